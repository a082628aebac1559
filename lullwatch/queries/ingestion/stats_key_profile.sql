WITH weekly AS (
    SELECT date_trunc('week', exported_at)::DATE AS week, infos.stats AS stats FROM raw_collects
), entries AS (
    SELECT week, unnest(map_keys(stats)) AS stat_key, unnest(map_values(stats)) AS content FROM weekly
), numbers AS (
    SELECT *, CASE WHEN regexp_full_match(content, '\d{1,12}(\.\d+)?') THEN try_cast(content AS DOUBLE) END AS n
    FROM entries
)
SELECT week, stat_key, count(*) AS entry_count, count(*) / any_value(week_rows) AS presence,
       count(*) - count(content) AS null_count, count(n) AS numeric_count,
       min(n) AS min_value, max(n) AS max_value, avg(n) AS mean_value
FROM numbers JOIN (SELECT week, count(*) AS week_rows FROM weekly GROUP BY week) USING (week)
GROUP BY week, stat_key
