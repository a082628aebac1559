WITH reported AS (
    SELECT territory_uid, count(*) AS times, min(reported_at) AS first_reported_at
    FROM alert_reviews
    WHERE territory_uid IS NOT NULL
    GROUP BY territory_uid
), typed AS (
    SELECT territory_uid, alert_ref, verdict
    FROM alert_reviews
    WHERE reviewed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY territory_uid ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT territory_uid,
       CASE WHEN times IS NULL THEN 'new' WHEN is_stopped THEN 'open' ELSE 'cleared' END AS alert_state,
       updated_at AS silent_since, website, coalesce(times, 0) AS times_reported, first_reported_at,
       alert_ref, verdict
FROM {{stopped_collect_candidates}}
FULL JOIN reported USING (territory_uid)
LEFT JOIN typed USING (territory_uid)
