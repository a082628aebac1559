SELECT entry.key AS department_code, entry.value ->> '$' AS department_name
FROM (SELECT file_path, CASE WHEN json_valid(file_text) THEN file_text END AS document FROM department_files),
     json_each(document) entry
WHERE json_type(document) = 'OBJECT' AND entry.type = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY entry.key ORDER BY file_path DESC, entry.id DESC) = 1
