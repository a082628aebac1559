SELECT * FROM {{reverse_running_sum}} WHERE sum_scrapped = 0 AND "interval" >= 12 * 86400000000
