SELECT * FROM {{stopped_collect_candidates}}
