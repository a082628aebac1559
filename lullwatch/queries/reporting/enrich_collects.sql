SELECT r.*, substr(territory_uid, 1, 6) AS kind, code_commune, nom_commune, department_name
FROM {{normalize_collects}} r
JOIN territories ON code_commune = substr(territory_uid, 7)
LEFT JOIN {{scan_departments_json}}
    ON department_code = substr(territory_uid, 7, 2) AND NOT starts_with(territory_uid, 'FREPCI')
