WITH placed AS (
    SELECT *, regexp_extract(address, '[A-Z]+') AS letters, try_cast(regexp_extract(address, '\d+') AS BIGINT) AS line
    FROM workbook_cells
    WHERE regexp_full_match(address, '[A-Z]+\d+')
), cells AS (
    SELECT *, regexp_replace(formula, '([A-Z])\d+', '\10', 'g') || list_transform(
        regexp_extract_all(formula, '[A-Z](\d+)', 1), lambda digits: digits::BIGINT - line)::VARCHAR AS shape
    FROM placed
    WHERE line > 1
), lines AS (
    SELECT file_path, sheet, line, count(*) OVER (PARTITION BY file_path, sheet) AS height
    FROM cells
    GROUP BY file_path, sheet, line
), shapes AS (
    SELECT file_path, sheet, letters, shape AS usual, count(shape) AS uses
    FROM cells
    GROUP BY file_path, sheet, letters, shape
)
SELECT file_path, sheet, letters || line AS address,
       CASE WHEN cells.address IS NULL THEN 'missing' WHEN formula IS NULL THEN 'overwritten' ELSE 'different'
       END AS problem,
       formula
FROM shapes
JOIN lines USING (file_path, sheet)
LEFT JOIN cells USING (file_path, sheet, letters, line)
WHERE uses >= 2 AND 2 * uses > height AND shape IS DISTINCT FROM usual
