WITH runs AS (
    SELECT territory_uid, item_scraped_count,
           updated_at + INTERVAL 12 DAY > max(updated_at) OVER (PARTITION BY territory_uid) AS recent
    FROM {{dated_runs}}
)
SELECT territory_uid,
       count(*) FILTER (NOT recent) AS earlier_runs,
       median(item_scraped_count) FILTER (NOT recent) AS earlier_median,
       count(*) FILTER (recent) AS recent_runs,
       median(item_scraped_count) FILTER (recent) AS recent_median
FROM runs
WHERE item_scraped_count > 0
GROUP BY territory_uid
HAVING earlier_runs >= 2 AND recent_runs >= 2 AND earlier_median > 9 AND recent_median <= earlier_median / 4
