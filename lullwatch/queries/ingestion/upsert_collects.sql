WITH versions AS (
    SELECT *
    FROM (SELECT *, file_path IS NOT NULL AS landed FROM {{union_collect_batches}})
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, landed
        ORDER BY updated_at DESC, item_scraped_count, website, finish_reason, status, territory_uid) = 1
), actions AS (
    SELECT id,
           CASE WHEN s.landed IS NULL THEN 'inserted'
                WHEN i.updated_at > s.updated_at THEN 'updated'
                WHEN i.updated_at IS NOT NULL AND s.updated_at IS NULL THEN 'updated'
                ELSE 'kept'
           END AS merge_action
    FROM (FROM versions WHERE NOT landed) s FULL JOIN (FROM versions WHERE landed) i USING (id)
)
SELECT updated_at, website, territory_uid, id, item_scraped_count, finish_reason, status, merge_action
FROM versions JOIN actions USING (id)
WHERE landed = (merge_action <> 'kept')
