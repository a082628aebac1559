SELECT *, epoch_us(updated_at_last) - epoch_us(updated_at) AS "interval"
FROM {{pair_with_last_collect}}
