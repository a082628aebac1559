SELECT updated_at, website, territory_uid, id, item_scraped_count, finish_reason, status
FROM {{flattened_records}}
