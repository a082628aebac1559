SELECT * FROM {{normalize_collects}}
UNION ALL BY NAME
SELECT * FROM {{ingest_collect_exports}}
