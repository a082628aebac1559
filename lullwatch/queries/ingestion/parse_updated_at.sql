SELECT id, written, updated_at FROM {{flattened_records}}
