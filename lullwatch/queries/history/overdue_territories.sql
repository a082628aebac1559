WITH times AS (
    SELECT DISTINCT territory_uid, updated_at FROM {{dated_runs}} WHERE updated_at < TIMESTAMP '2024-05-01'
), gaps AS (
    SELECT *, epoch_us(updated_at) - lag(epoch_us(updated_at)) OVER (
        PARTITION BY territory_uid ORDER BY updated_at) AS gap
    FROM times
), habits AS (
    SELECT territory_uid, max(updated_at) AS last_run_at, median(gap) AS usual_gap,
           epoch_us(TIMESTAMP '2024-05-01') - epoch_us(max(updated_at)) AS idle
    FROM gaps
    GROUP BY territory_uid
    HAVING count(*) >= 3
)
SELECT territory_uid, last_run_at, usual_gap / 3600e6 AS usual_gap_hours, idle / 3600e6 AS idle_hours
FROM habits
WHERE idle >= 12 * 86400000000 AND idle > 3 * usual_gap
