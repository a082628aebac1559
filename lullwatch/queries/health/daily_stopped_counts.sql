WITH daily AS (
    SELECT territory_uid, updated_at::DATE AS ran_on, item_scraped_count
    FROM {{dated_runs}}
    QUALIFY row_number() OVER (
        PARTITION BY territory_uid, ran_on ORDER BY updated_at DESC, id, item_scraped_count) = 1
), states AS (
    SELECT midnight::DATE AS run_day, daily.*
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-30', INTERVAL 1 DAY) calendar(midnight)
    JOIN daily ON ran_on <= midnight
    QUALIFY row_number() OVER (PARTITION BY territory_uid, midnight ORDER BY ran_on DESC) = 1
)
SELECT run_day,
       CASE WHEN starts_with(territory_uid, 'FREPCI') THEN 'EPCI' ELSE substr(territory_uid, 7, 2) END AS department,
       count(*) AS known_count,
       count(*) FILTER (item_scraped_count = 0) AS stopped_count,
       count(*) FILTER (ran_on = run_day) AS ran_count
FROM states
GROUP BY run_day, department
