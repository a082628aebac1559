SELECT
    * REPLACE (CASE WHEN regexp_full_match(updated_at,
             '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
             AND NOT starts_with(updated_at, '0000')
        THEN try_cast(regexp_extract(updated_at, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP)
             - to_minutes(CASE WHEN length(updated_at) > 19 AND updated_at[-6] IN ('+', '-')
                   THEN try_cast(updated_at[-6] || '1' AS INT)
                        * (60 * try_cast(updated_at[-5:-4] AS INT) + try_cast(updated_at[-2:] AS INT))
                   ELSE 0 END)
    END AS updated_at),
    updated_at AS written,
    CASE WHEN NOT coalesce(map_contains(infos.stats, 'item_scraped_count'), false) THEN 0
         WHEN regexp_full_match(infos.stats['item_scraped_count'], '\d{1,12}')
         THEN try_cast(infos.stats['item_scraped_count'] AS BIGINT)
    END AS item_scraped_count,
    CASE WHEN map_contains(infos.stats, 'finish_reason') THEN infos.stats['finish_reason'] ELSE '0'
    END AS finish_reason
FROM raw_collects
