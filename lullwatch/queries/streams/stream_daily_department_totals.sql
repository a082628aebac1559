SELECT updated_at::DATE AS run_day, department, department_name, count(*) AS run_count,
       count(*) FILTER (item_scraped_count = 0) AS empty_count,
       coalesce(sum(item_scraped_count), 0)::BIGINT AS item_total
FROM (
    SELECT *, CASE WHEN starts_with(territory_uid, 'FREPCI') THEN 'EPCI' ELSE substr(territory_uid, 7, 2) END AS department
    FROM {{timely_runs}}
)
LEFT JOIN {{scan_departments_json}} ON department_code = department
GROUP BY run_day, department, department_name
