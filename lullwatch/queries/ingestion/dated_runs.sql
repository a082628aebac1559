SELECT * FROM {{flattened_records}} WHERE territory_uid IS NOT NULL AND updated_at IS NOT NULL
