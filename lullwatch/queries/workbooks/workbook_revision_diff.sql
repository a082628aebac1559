WITH sent AS (
    SELECT substr(file_path, 6) AS workbook, sheet, address, coalesce(formula, literal) AS old_content
    FROM workbook_cells
    WHERE starts_with(file_path, 'sent/')
), returned AS (
    SELECT substr(file_path, 10) AS workbook, sheet, address, coalesce(formula, literal) AS new_content
    FROM workbook_cells
    WHERE starts_with(file_path, 'returned/')
)
SELECT workbook, sheet, address,
       CASE WHEN old_content IS NULL THEN 'added' WHEN new_content IS NULL THEN 'removed' ELSE 'changed'
       END AS change_kind,
       old_content, new_content
FROM sent FULL JOIN returned USING (workbook, sheet, address)
WHERE old_content IS DISTINCT FROM new_content
  AND workbook IN (SELECT workbook FROM sent INTERSECT SELECT workbook FROM returned)
