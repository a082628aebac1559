SELECT * FROM {{ingest_collect_exports}}
