WITH visits AS (
    SELECT nullif(lower(regexp_extract(website, '://([^/:?#]*)', 1)), '') AS host,
           updated_at::DATE AS run_day, bool_and(item_scraped_count = 0) AS all_empty
    FROM {{dated_runs}}
    WHERE item_scraped_count IS NOT NULL
    GROUP BY host, run_day, territory_uid
)
SELECT host, run_day, count(*) AS territory_count, count(*) FILTER (all_empty) AS empty_count
FROM visits
WHERE host IS NOT NULL
GROUP BY host, run_day
HAVING territory_count >= 3 AND 5 * empty_count >= 4 * territory_count
