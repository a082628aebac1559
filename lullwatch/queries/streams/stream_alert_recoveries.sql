SELECT review_id, territory_uid, min(updated_at) AS recovered_at, max(item_scraped_count) AS best_count
FROM alert_reviews JOIN {{dated_runs}} USING (territory_uid)
WHERE item_scraped_count > 0 AND updated_at > reported_at AND updated_at <= reported_at + INTERVAL 12 DAY
GROUP BY review_id, territory_uid
