SELECT file_path, 'malformed_file' AS problem, NULL AS time_text, 0 AS record_count
FROM {{export_verdicts}}
WHERE verdict = 'malformed'
UNION ALL
SELECT file_path, 'bad_time', updated_at, count(*)
FROM {{exported_records}}
WHERE updated_at <> '' AND NOT (
    regexp_full_match(updated_at,
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
    AND NOT starts_with(updated_at, '0000') AND try_cast(updated_at[:10] AS DATE) IS NOT NULL)
GROUP BY file_path, updated_at
