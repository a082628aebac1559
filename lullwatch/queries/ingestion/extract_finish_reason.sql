SELECT id, finish_reason FROM {{flattened_records}}
