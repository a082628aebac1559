WITH runs AS (
    SELECT r.*, rank() OVER (PARTITION BY id ORDER BY exported_at, file_path) AS delivery
    FROM {{ingest_collect_exports}} r JOIN export_files USING (file_path)
)
SELECT file_path, verdict,
       count(delivery) AS record_count,
       count(delivery) FILTER (id IS NULL OR territory_uid IS NULL OR updated_at IS NULL) AS incomplete_count,
       count(id) FILTER (delivery > 1) AS seen_before_count,
       min(updated_at) AS first_run_at,
       max(updated_at) AS last_run_at
FROM {{export_verdicts}} LEFT JOIN runs USING (file_path)
GROUP BY file_path, verdict
