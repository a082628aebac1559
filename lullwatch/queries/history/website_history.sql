WITH visits AS (
    SELECT territory_uid, updated_at, website, item_scraped_count,
           dense_rank() OVER (PARTITION BY territory_uid ORDER BY updated_at, website)
               - dense_rank() OVER (PARTITION BY territory_uid, website ORDER BY updated_at) AS stretch
    FROM {{dated_runs}}
    WHERE website <> ''
), versions AS (
    SELECT territory_uid, website, min(updated_at) AS valid_from, count(*) AS run_count,
           coalesce(sum(item_scraped_count), 0)::BIGINT AS item_total
    FROM visits
    GROUP BY territory_uid, website, stretch
)
SELECT territory_uid, row_number() OVER in_order AS version_no, website, valid_from,
       lead(valid_from) OVER in_order AS valid_to, run_count, item_total
FROM versions
WINDOW in_order AS (PARTITION BY territory_uid ORDER BY valid_from, website)
