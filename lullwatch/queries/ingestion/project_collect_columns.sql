SELECT updated_at, website, territory_uid, id, status FROM raw_collects
