SELECT c.*, code_commune, nom_commune, department_name, '' AS alert_ref, '2024-05-01' AS report_date
FROM {{stopped_collect_candidates}} c
JOIN territories ON code_commune = substr(territory_uid, 7)
LEFT JOIN {{scan_departments_json}}
    ON department_code = substr(territory_uid, 7, 2) AND NOT starts_with(territory_uid, 'FREPCI')
