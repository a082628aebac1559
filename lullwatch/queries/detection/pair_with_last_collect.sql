SELECT *,
       first_value(updated_at) OVER newest_first AS updated_at_last,
       first_value(item_scraped_count) OVER newest_first AS item_scraped_count_last
FROM {{filter_min_collects}}
WINDOW newest_first AS (PARTITION BY territory_uid ORDER BY updated_at DESC, id, item_scraped_count)
QUALIFY updated_at_last IS NOT NULL
