WITH tried AS (
    SELECT audit_id, checked_at, [
        CASE WHEN regexp_full_match(checked_at,
                 '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
             THEN try_cast(regexp_extract(checked_at, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP)
                  - to_minutes(CASE WHEN length(checked_at) > 19 AND checked_at[-6] IN ('+', '-')
                        THEN try_cast(checked_at[-6] || '1' AS INT)
                             * (60 * try_cast(checked_at[-5:-4] AS INT) + try_cast(checked_at[-2:] AS INT))
                        ELSE 0 END) END,
        CASE WHEN shape = '0000-00-00 00:00' THEN try_strptime(checked_at, '%Y-%m-%d %H:%M') END,
        CASE WHEN shape IN ('0000-00-00T00:00:00+0000', '0000-00-00T00:00:00-0000')
                  AND checked_at[-4:] <= '1800' AND checked_at[-2] <= '5'
             THEN try_strptime(checked_at[:19], '%Y-%m-%dT%H:%M:%S')
                  - to_minutes(try_cast(checked_at[-5] || '1' AS INT)
                        * (60 * try_cast(checked_at[-4:-3] AS INT) + try_cast(checked_at[-2:] AS INT))) END,
        CASE WHEN shape = '00000000T000000Z' THEN try_strptime(checked_at, '%Y%m%dT%H%M%SZ') END,
        CASE WHEN shape = '00/00/0000 00:00' THEN try_strptime(checked_at, '%m/%d/%Y %H:%M') END,
        CASE WHEN shape = '00/00/0000 00:00' THEN try_strptime(checked_at, '%d/%m/%Y %H:%M') END
    ] AS times
    FROM (SELECT *, regexp_replace(checked_at, '\d', '0', 'g') AS shape FROM run_audits)
)
SELECT audit_id, checked_at,
       list_position([time IS NOT NULL FOR time IN times], true)::INT AS format_no,
       times[format_no] AS checked_utc
FROM tried
