WITH stopped AS (
    SELECT territory_uid, updated_at AS silent_since, website AS silent_website
    FROM {{stopped_collect_candidates}}
), runs AS (
    SELECT * FROM {{dated_runs}} JOIN stopped USING (territory_uid)
), fruitful AS (
    SELECT territory_uid, updated_at, website
    FROM runs
    WHERE item_scraped_count > 0
    QUALIFY row_number() OVER (
        PARTITION BY territory_uid
        ORDER BY updated_at DESC, id, item_scraped_count, website, finish_reason, status) = 1
), silent AS (
    SELECT * FROM runs WHERE item_scraped_count = 0 AND updated_at >= silent_since
), reasons AS (
    SELECT territory_uid, finish_reason AS top_reason
    FROM silent
    WHERE finish_reason IS NOT NULL
    GROUP BY territory_uid, finish_reason
    QUALIFY row_number() OVER (PARTITION BY territory_uid ORDER BY count(*) DESC, finish_reason) = 1
), errors AS (
    SELECT territory_uid,
           sum(try_cast(n AS BIGINT)) FILTER (regexp_full_match(k, 'downloader/response_status_count/4\d\d')) AS client,
           sum(try_cast(n AS BIGINT)) FILTER (regexp_full_match(k, 'downloader/response_status_count/5\d\d')) AS server
    FROM (SELECT territory_uid, unnest(map_keys(infos.stats)) AS k, unnest(map_values(infos.stats)) AS n FROM silent)
    WHERE regexp_full_match(n, '\d{1,12}')
    GROUP BY territory_uid
)
SELECT territory_uid, silent_since, updated_at AS last_productive_at, website AS last_productive_website,
       website <> silent_website AS website_changed, silent_runs, top_reason,
       coalesce(client, 0)::BIGINT AS client_errors, coalesce(server, 0)::BIGINT AS server_errors
FROM stopped
JOIN (SELECT territory_uid, count(*) AS silent_runs FROM silent GROUP BY territory_uid) USING (territory_uid)
LEFT JOIN fruitful USING (territory_uid)
LEFT JOIN reasons USING (territory_uid)
LEFT JOIN errors USING (territory_uid)
