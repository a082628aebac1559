WITH wanted AS (
    SELECT file_path, request_no, coalesce(named, active) AS sheet, address
    FROM (SELECT file_path, min(sheet) FILTER (is_active_sheet) AS active FROM workbook_cells GROUP BY file_path),
         (VALUES (1, NULL, 'A2'), (2, NULL, 'K2'), (3, 'pairs', 'J3'), (4, 'pairs', 'N2'))
             requests(request_no, named, address)
)
SELECT wanted.*, cell_value, coalesce(resolution, 'blank') AS resolution
FROM wanted LEFT JOIN {{resolve_cell_values}} USING (file_path, sheet, address)
