WITH sides AS (
    SELECT 'indicators' AS stage, 1 AS weight, territory_uid, id, updated_at,
           is_stopped = 'TRUE' AS is_stopped, was_active = 'TRUE' AS was_active
    FROM {{sheet_style_indicators}}
    UNION ALL
    SELECT 'indicators', -1, territory_uid, id, updated_at, is_stopped, was_active FROM {{processed_pairs}}
    UNION ALL
    SELECT 'candidates', 1, territory_uid, id, updated_at, is_stopped, was_active FROM {{silent_streak_collects}}
    UNION ALL
    SELECT 'candidates', -1, territory_uid, id, updated_at, is_stopped, was_active FROM {{stopped_collect_candidates}}
)
SELECT stage, CASE WHEN sum(weight) > 0 THEN 'sheet' ELSE 'code' END AS side,
       territory_uid, id, updated_at, is_stopped, was_active, abs(sum(weight))::BIGINT AS surplus
FROM sides
GROUP BY stage, territory_uid, id, updated_at, is_stopped, was_active
HAVING sum(weight) <> 0
