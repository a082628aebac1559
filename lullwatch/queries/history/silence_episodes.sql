WITH runs AS (
    SELECT territory_uid, updated_at, item_scraped_count = 0 AS is_empty,
           count(*) FILTER (item_scraped_count > 0) OVER (
               PARTITION BY territory_uid
               ORDER BY updated_at, id DESC NULLS FIRST, item_scraped_count DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS productive_before
    FROM {{dated_runs}}
    WHERE item_scraped_count IS NOT NULL
)
SELECT territory_uid,
       row_number() OVER (PARTITION BY territory_uid ORDER BY productive_before) AS episode_no,
       min(updated_at) AS started_at,
       max(updated_at) FILTER (is_empty) AS last_empty_at,
       count(*) FILTER (is_empty) AS run_count,
       max(updated_at) FILTER (NOT is_empty) AS recovered_at,
       last_empty_at >= started_at + INTERVAL 12 DAY AS is_long
FROM runs
GROUP BY territory_uid, productive_before
HAVING bool_or(is_empty)
