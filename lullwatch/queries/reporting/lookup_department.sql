SELECT r.*, department_name
FROM {{normalize_collects}} r
LEFT JOIN {{scan_departments_json}}
    ON department_code = substr(territory_uid, 7, 2) AND NOT starts_with(territory_uid, 'FREPCI')
