SELECT *, '' AS alert_ref, '2024-05-01' AS report_date FROM {{stopped_collect_candidates}}
