SELECT DISTINCT * FROM {{normalize_collects}}
