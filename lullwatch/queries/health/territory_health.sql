WITH totals AS (
    SELECT territory_uid, count(*) AS run_count, count(id) AS ids, max(item_scraped_count) AS best_count,
           max(updated_at) AS last_run_at,
           max(updated_at) FILTER (item_scraped_count > 0) AS last_productive_at
    FROM {{normalize_collects}}
    WHERE territory_uid IS NOT NULL
    GROUP BY territory_uid
)
SELECT territory_uid,
       CASE WHEN ids < 2 OR last_run_at IS NULL THEN 'too_few_runs'
            WHEN latest.item_scraped_count IS NULL THEN 'unknown'
            WHEN latest.item_scraped_count > 0 THEN 'producing'
            WHEN best_count <= 9 THEN 'never_active'
            WHEN is_stopped THEN 'stopped'
            ELSE 'watch'
       END AS health,
       run_count, best_count, last_run_at, last_productive_at
FROM totals
LEFT JOIN {{latest_collect}} latest USING (territory_uid)
LEFT JOIN {{stopped_collect_candidates}} USING (territory_uid)
