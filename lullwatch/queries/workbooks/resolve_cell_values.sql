SELECT *,
       CASE WHEN formula IS NULL THEN literal ELSE cached END AS cell_value,
       CASE WHEN formula IS NULL THEN 'literal' WHEN cached IS NULL THEN 'unevaluated' ELSE 'cached'
       END AS resolution
FROM workbook_cells
