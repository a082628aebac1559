SELECT * FROM {{reverse_running_sum}}
QUALIFY bool_or(was_active) OVER (PARTITION BY territory_uid)
