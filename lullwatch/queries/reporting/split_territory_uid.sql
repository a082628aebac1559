SELECT id, territory_uid, substr(territory_uid, 1, 6) AS kind, substr(territory_uid, 7) AS code_commune,
       CASE WHEN NOT starts_with(territory_uid, 'FREPCI') THEN substr(territory_uid, 7, 2) END AS department_code
FROM raw_collects
