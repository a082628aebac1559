SELECT * FROM (
    SELECT id, territory_uid, written AS updated_at, exported_at,
           concat_ws(',',
               CASE WHEN id IS NULL THEN 'no_id' END,
               CASE WHEN NOT regexp_full_match(coalesce(territory_uid, ''), '[A-Z]{6}[A-Z0-9]+') THEN 'bad_uid' END,
               CASE WHEN r.updated_at IS NULL THEN 'bad_time' END,
               CASE WHEN infos.stats IS NULL THEN 'no_stats' END,
               CASE WHEN item_scraped_count IS NULL THEN 'bad_count' END) AS reasons
    FROM {{flattened_records}} r
)
WHERE reasons <> ''
