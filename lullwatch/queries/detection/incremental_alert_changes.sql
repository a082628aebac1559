WITH lists AS (
    SELECT 'old' AS list, * FROM {{flattened_records}} WHERE exported_at < TIMESTAMP '2024-04-01'
    UNION ALL
    SELECT 'new', * FROM {{flattened_records}}
), silent AS (
    SELECT list, territory_uid, updated_at
    FROM lists
    WHERE territory_uid IS NOT NULL
    WINDOW history AS (PARTITION BY list, territory_uid)
    QUALIFY item_scraped_count = 0
        AND count(id) OVER history >= 2
        AND max(item_scraped_count) OVER history > 9
        AND first_value(item_scraped_count) OVER (history ORDER BY updated_at DESC, id, item_scraped_count) = 0
        AND sum(item_scraped_count) OVER (history ORDER BY updated_at DESC, id, item_scraped_count) = 0
        AND updated_at + INTERVAL 12 DAY <= max(updated_at) OVER history
), starts AS (
    SELECT territory_uid,
           min(updated_at) FILTER (list = 'old') AS old_silent_since,
           min(updated_at) FILTER (list = 'new') AS new_silent_since
    FROM silent
    GROUP BY territory_uid
)
SELECT territory_uid,
       CASE WHEN old_silent_since IS NULL THEN 'raised'
            WHEN new_silent_since IS NULL THEN 'cleared'
            ELSE 'moved'
       END AS change_kind,
       old_silent_since, new_silent_since
FROM starts
WHERE old_silent_since IS DISTINCT FROM new_silent_since
