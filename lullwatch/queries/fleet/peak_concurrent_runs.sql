WITH spans AS (
    SELECT DISTINCT id, territory_uid, updated_at AS ended,
           updated_at - to_microseconds(
               (try_cast(infos.stats['elapsed_time_seconds'] AS DECIMAL(24, 6)) * 1000000)::BIGINT) AS began
    FROM {{flattened_records}}
    WHERE regexp_full_match(infos.stats['elapsed_time_seconds'], '\d{1,6}(\.\d{1,6})?')
), levels AS (
    SELECT *, sum(step) OVER (ORDER BY moment)::BIGINT AS under_way
    FROM (SELECT unnest([began, ended]) AS moment, unnest([1, -1]) AS step FROM spans WHERE began < ended)
)
SELECT moment::DATE AS run_day, count(*) AS started_count, max(under_way) AS peak_count,
       first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels
WHERE step = 1
GROUP BY run_day
