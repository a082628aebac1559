SELECT territory_uid, id, updated_at AS silent_since, updated_at_last AS last_run_at
FROM {{stopped_collect_candidates}}
