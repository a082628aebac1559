SELECT * FROM {{normalize_collects}} WHERE territory_uid IN {{ever_active_territories}}
