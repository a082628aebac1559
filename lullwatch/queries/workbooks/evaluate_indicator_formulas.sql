WITH cells AS (
    SELECT *, regexp_extract_all(formula, '[A-Z]+\d+') AS operands,
           CASE WHEN value_type = 'number' AND isfinite(try_cast(cell_value AS DOUBLE))
                THEN try_cast(cell_value AS DOUBLE) END AS n
    FROM {{resolve_cell_values}}
), inputs AS (
    SELECT f.file_path, f.sheet, f.address, f.formula, f.cached,
           CASE WHEN x.address IS NULL THEN 0 ELSE x.n END AS x,
           CASE WHEN y.address IS NULL THEN 0 ELSE y.n END AS y
    FROM cells f
    LEFT JOIN cells x ON x.file_path = f.file_path AND x.sheet = f.sheet AND x.address = f.operands[1]
    LEFT JOIN cells y ON y.file_path = f.file_path AND y.sheet = f.sheet AND y.address = f.operands[2]
    WHERE regexp_full_match(f.formula, '=\([A-Z]+\d+-[A-Z]+\d+\)|=IF\([A-Z]+\d+(=0|>9), "TRUE", "FALSE"\)')
), results AS (
    SELECT *,
           CASE WHEN formula LIKE '=(%' THEN x - y END AS number_value,
           upper(CASE WHEN formula LIKE '%=0,%' THEN x = 0 WHEN formula LIKE '%>9,%' THEN x > 9 END::VARCHAR)
               AS text_value
    FROM inputs
)
SELECT file_path, sheet, address, number_value, text_value,
       CASE WHEN cached IS NULL THEN 'absent' ELSE 'stale' END AS cache_state
FROM results
WHERE cached IS NULL
   OR cached <> text_value
   OR number_value IS NOT NULL AND NOT coalesce(abs(try_cast(cached AS DOUBLE) - number_value) <= 1e-6, false)
