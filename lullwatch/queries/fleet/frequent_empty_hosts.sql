SELECT host, count(*) AS empty_runs, sum(count(*)) OVER ()::BIGINT AS total_empty
FROM (
    SELECT nullif(lower(regexp_extract(website, '://([^/:?#]*)', 1)), '') AS host
    FROM {{normalize_collects}}
    WHERE item_scraped_count = 0
)
WHERE host IS NOT NULL
GROUP BY host
QUALIFY 500 * empty_runs >= total_empty
