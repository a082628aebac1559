SELECT *,
       coalesce(item_scraped_count_last = 0, false) AS is_stopped,
       coalesce(item_scraped_count > 9, false) AS was_active
FROM {{interval_to_last}}
