WITH steps AS (
    SELECT lag(coalesce(finish_reason, 'unknown')) OVER (
               PARTITION BY territory_uid
               ORDER BY updated_at, id DESC NULLS FIRST, item_scraped_count DESC NULLS FIRST,
                        website DESC NULLS FIRST, finish_reason DESC NULLS FIRST, status DESC NULLS FIRST
           ) AS from_reason,
           coalesce(finish_reason, 'unknown') AS to_reason,
           item_scraped_count
    FROM {{dated_runs}}
)
SELECT from_reason, to_reason, count(*) AS transition_count,
       count(*) FILTER (item_scraped_count = 0) AS empty_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_reason) AS share
FROM steps
WHERE from_reason IS NOT NULL
GROUP BY from_reason, to_reason
