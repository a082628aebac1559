SELECT file_path,
       CASE WHEN json_type(record, '$.id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> '$.id' AS BIGINT) END AS id,
       record ->> '$.territory_uid' AS territory_uid,
       record ->> '$.updated_at' AS updated_at,
       record ->> '$.website' AS website,
       record ->> '$.status' AS status,
       CASE WHEN json_type(record, '$.infos.stats') = 'OBJECT' THEN record -> '$.infos.stats' END AS stats
FROM (SELECT file_path, unnest(records) AS record FROM {{export_verdicts}} WHERE verdict = 'loaded')
