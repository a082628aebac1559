SELECT exported_at::DATE AS export_day,
       count(*) AS run_count,
       count(*) FILTER (exported_at > updated_at + INTERVAL 48 HOUR) AS late_count,
       count(*) FILTER (newest_before > updated_at) AS out_of_order_count,
       max(epoch_us(exported_at) - epoch_us(updated_at)) / 3600e6 AS max_delay_hours
FROM (
    SELECT *, max(updated_at) OVER (
        PARTITION BY territory_uid ORDER BY epoch_us(exported_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM {{dated_runs}}
)
GROUP BY export_day
