WITH lengths AS (
    SELECT ((epoch_us(coalesce(recovered_at, last_empty_at)) - epoch_us(started_at)) // 86400000000)::INT AS silent_days,
           count(recovered_at) AS recovered,
           count(*) - count(recovered_at) AS still_open
    FROM {{silence_episodes}}
    GROUP BY silent_days
)
SELECT *, product(1 - recovered / at_risk) OVER (ORDER BY silent_days) AS survival
FROM (
    SELECT silent_days, sum(recovered + still_open) OVER (ORDER BY silent_days DESC)::BIGINT AS at_risk,
           recovered, still_open
    FROM lengths
)
