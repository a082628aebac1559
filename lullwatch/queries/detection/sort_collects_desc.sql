SELECT row_number() OVER (
           ORDER BY territory_uid DESC, updated_at DESC, id, item_scraped_count, website, finish_reason, status
       ) AS sort_position, *
FROM {{normalize_collects}}
ORDER BY sort_position
