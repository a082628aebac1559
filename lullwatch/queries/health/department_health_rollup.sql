WITH states AS (
    SELECT *, CASE WHEN starts_with(territory_uid, 'FREPCI') THEN 'EPCI' ELSE substr(territory_uid, 7, 2) END AS department
    FROM {{territory_health}}
), totals AS (
    SELECT department, health, count(*) AS territory_count, sum(run_count)::BIGINT AS run_count
    FROM states
    GROUP BY CUBE (department, health)
    HAVING count(*) > 0
)
SELECT coalesce(t.department, 'ALL') AS department, coalesce(t.health, 'ALL') AS health, department_name,
       t.territory_count, t.run_count, t.territory_count / whole.territory_count AS share
FROM totals t
JOIN totals whole ON whole.health IS NULL AND whole.department IS NOT DISTINCT FROM t.department
LEFT JOIN {{scan_departments_json}} ON department_code = t.department AND t.department <> 'EPCI'
