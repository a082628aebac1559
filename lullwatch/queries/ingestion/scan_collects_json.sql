SELECT *, 'loaded' AS verdict FROM {{ingest_collect_exports}}
UNION ALL BY NAME
SELECT file_path, verdict FROM {{export_verdicts}} WHERE verdict = 'malformed'
