SELECT * FROM {{normalize_collects}}
WHERE territory_uid IS NOT NULL
QUALIFY count(id) OVER (PARTITION BY territory_uid) >= 2
