SELECT * FROM {{ever_active_collects}} WHERE sum_scrapped = 0 AND "interval" >= 12 * 86400000000
