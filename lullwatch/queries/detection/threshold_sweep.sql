WITH stopped AS (
    SELECT count(id) AS ids, max(item_scraped_count) AS best,
           max("interval") FILTER (sum_scrapped = 0) AS silence
    FROM {{reverse_running_sum}}
    GROUP BY territory_uid
), judged AS (
    SELECT min_runs, active_above, silent_days,
           ids >= min_runs AND best > active_above AND silence >= silent_days * 86400000000 AS found,
           best > 9 AND silence >= 12 * 86400000000 AS usual
    FROM unnest([2, 10, 30]) a(min_runs)
    CROSS JOIN unnest([0, 9, 49]) b(active_above)
    CROSS JOIN unnest([3, 7, 12, 30]) c(silent_days)
    LEFT JOIN stopped ON true
)
SELECT min_runs, active_above, silent_days,
       count(*) FILTER (found) AS candidate_count,
       count(*) FILTER (found AND NOT usual) AS gained,
       count(*) FILTER (usual AND NOT found) AS lost
FROM judged
GROUP BY min_runs, active_above, silent_days
