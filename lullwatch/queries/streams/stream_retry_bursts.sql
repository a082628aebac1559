WITH marked AS (
    SELECT territory_uid, updated_at, item_scraped_count,
           updated_at > lag(updated_at) OVER (PARTITION BY territory_uid ORDER BY updated_at)
               + INTERVAL 30 MINUTE AS after_pause
    FROM {{timely_runs}}
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY territory_uid ORDER BY updated_at) AS burst
    FROM marked
)
SELECT territory_uid, min(updated_at) AS started_at, max(updated_at) AS ended_at, count(*) AS run_count,
       count(*) FILTER (item_scraped_count = 0) AS empty_count
FROM numbered
GROUP BY territory_uid, burst
HAVING count(*) >= 3
