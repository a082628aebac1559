SELECT *, coalesce(item_scraped_count_last = 0, false) AS is_stopped FROM {{pair_with_last_collect}}
