SELECT *, coalesce(item_scraped_count > 9, false) AS was_active FROM {{normalize_collects}}
