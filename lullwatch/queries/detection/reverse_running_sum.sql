SELECT *,
       CASE WHEN item_scraped_count IS NOT NULL THEN sum(item_scraped_count) OVER (
           PARTITION BY territory_uid
           ORDER BY updated_at DESC, id, item_scraped_count, website, finish_reason, status
           ROWS UNBOUNDED PRECEDING)
       END::BIGINT AS sum_scrapped
FROM {{filter_currently_stopped}}
