SELECT DISTINCT territory_uid, updated_at,
       count(*) OVER period AS run_count,
       count(*) FILTER (item_scraped_count = 0) OVER period AS empty_count,
       coalesce(sum(item_scraped_count) OVER period, 0)::BIGINT AS item_total
FROM {{dated_runs}}
WINDOW period AS (
    PARTITION BY territory_uid ORDER BY epoch_us(updated_at)
    RANGE BETWEEN 12 * 86400000000 - 1 PRECEDING AND CURRENT ROW)
