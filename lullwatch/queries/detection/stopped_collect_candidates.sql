SELECT * FROM {{silent_streak_collects}}
QUALIFY row_number() OVER (
    PARTITION BY territory_uid ORDER BY "interval" DESC, id, website, finish_reason, status) = 1
