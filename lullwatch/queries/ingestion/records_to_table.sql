SELECT * REPLACE (to_json(map(json_keys(stats), stats ->> '$.*'))::VARCHAR AS stats)
FROM {{exported_records}}
