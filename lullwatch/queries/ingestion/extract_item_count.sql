SELECT id, item_scraped_count FROM {{flattened_records}}
