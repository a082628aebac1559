WITH parsed AS (
    SELECT file_path, exported_at,
           CASE WHEN json_valid(file_text) THEN file_text ELSE 'null' END::JSON AS document
    FROM export_files
), listed AS (SELECT *, json_extract(document, '$[*]') AS records FROM parsed)
SELECT file_path, exported_at, records,
       CASE WHEN contains(file_path, '/') OR NOT ends_with(file_path, '.json') THEN 'skipped'
            WHEN json_type(document) <> 'ARRAY' THEN 'malformed'
            WHEN len(records) = 0 THEN 'empty'
            WHEN list_distinct(json_type(document, '$[*]')) = ['OBJECT'] THEN 'loaded'
            ELSE 'malformed'
       END AS verdict
FROM listed
