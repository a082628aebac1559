WITH stopped AS (SELECT territory_uid FROM {{stopped_collect_candidates}}),
members AS (
    SELECT DISTINCT code_epci, 'FRCOMM' || code_commune AS uid FROM territories WHERE code_epci IS NOT NULL
), counts AS (
    SELECT code_epci, count(uid) AS member_count,
           count(*) FILTER (uid IN (SELECT territory_uid FROM raw_collects)) AS monitored_count,
           count(*) FILTER (uid IN (FROM stopped)) AS stopped_count
    FROM members
    GROUP BY code_epci
)
SELECT code_epci,
       (SELECT min(nom_commune) FROM territories WHERE code_commune = counts.code_epci) AS body_name,
       member_count, monitored_count, stopped_count,
       stopped_count / nullif(monitored_count, 0) AS stopped_share,
       'FREPCI' || code_epci IN (FROM stopped) AS body_stopped
FROM counts
