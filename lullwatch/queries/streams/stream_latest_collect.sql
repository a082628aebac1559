SELECT latest.*, run_count, item_total
FROM {{latest_collect}} latest
JOIN (
    SELECT territory_uid, count(*) AS run_count, coalesce(sum(item_scraped_count), 0)::BIGINT AS item_total
    FROM {{dated_runs}}
    GROUP BY territory_uid
) USING (territory_uid)
