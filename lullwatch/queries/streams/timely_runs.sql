SELECT * FROM {{dated_runs}} WHERE exported_at <= updated_at + INTERVAL 7 DAY
