WITH paired AS (
    SELECT review_id, territory_uid, lower(trim(verdict, ' ')) AS typed, reported_at,
           updated_at, id, item_scraped_count
    FROM alert_reviews LEFT JOIN {{dated_runs}} USING (territory_uid)
)
SELECT review_id, territory_uid,
       CASE WHEN typed IN ('broken', 'quiet') THEN typed END AS label,
       max(updated_at) FILTER (updated_at <= reported_at) AS prior_run_at,
       first(item_scraped_count ORDER BY updated_at DESC, id, item_scraped_count)
           FILTER (updated_at <= reported_at) AS prior_count,
       min(updated_at) FILTER (updated_at > reported_at AND item_scraped_count > 0) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(reported_at)) / 3600e6 AS hours_to_recover
FROM paired
GROUP BY review_id, territory_uid, typed, reported_at
