WITH silent AS (
    SELECT cutoff::DATE AS cutoff, territory_uid, id, updated_at AS silent_since,
           max(updated_at) OVER history AS last_run_at
    FROM {{dated_runs}}
    JOIN generate_series(TIMESTAMP '2024-01-08', TIMESTAMP '2024-04-29', INTERVAL 7 DAY) mondays(cutoff)
        ON updated_at < cutoff
    WINDOW history AS (PARTITION BY cutoff, territory_uid)
    QUALIFY item_scraped_count = 0
        AND count(id) OVER history >= 2
        AND max(item_scraped_count) OVER history > 9
        AND first_value(item_scraped_count) OVER (history ORDER BY updated_at DESC, id, item_scraped_count) = 0
        AND sum(item_scraped_count) OVER (history ORDER BY updated_at DESC, id, item_scraped_count) = 0
)
SELECT * FROM silent
WHERE silent_since + INTERVAL 12 DAY <= last_run_at
QUALIFY row_number() OVER (PARTITION BY cutoff, territory_uid ORDER BY silent_since, id) = 1
