SELECT *,
       (epoch_us(updated_at_last) - epoch_us(updated_at)) / 86400e6 AS "interval",
       CASE WHEN coalesce(item_scraped_count_last, 0) = 0 THEN 'TRUE' ELSE 'FALSE' END AS is_stopped,
       CASE WHEN item_scraped_count > 9 THEN 'TRUE' ELSE 'FALSE' END AS was_active
FROM {{pair_with_last_collect}}
