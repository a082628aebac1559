SELECT updated_at, website, territory_uid, id, item_scraped_count, finish_reason, status
FROM {{dated_runs}}
QUALIFY row_number() OVER (
    PARTITION BY territory_uid
    ORDER BY updated_at DESC, id, item_scraped_count, website, finish_reason, status) = 1
