WITH cells AS (
    SELECT file_path, row_num, col_num, cell_value
    FROM {{resolve_cell_values}}
    WHERE sheet = 'collects'
    QUALIFY row_number() OVER (PARTITION BY file_path, row_num, col_num ORDER BY address) = 1
), headings AS (
    SELECT file_path, cell_value AS heading, min(col_num) AS col_num
    FROM cells
    WHERE row_num = 1
    GROUP BY file_path, cell_value
), records AS (
    SELECT file_path, row_num,
           try_cast(max(cell_value) FILTER (heading = 'updated_at') AS DOUBLE) AS serial,
           max(cell_value) FILTER (heading = 'website') AS website,
           max(cell_value) FILTER (heading = 'territory_uid') AS territory_uid,
           max(cell_value) FILTER (heading = 'id' AND regexp_full_match(cell_value, '\d{1,18}'))::BIGINT AS id,
           max(cell_value) FILTER (
               heading = 'item_scraped_count' AND regexp_full_match(cell_value, '\d{1,18}')
           )::BIGINT AS item_scraped_count,
           max(cell_value) FILTER (heading = 'finish_reason') AS finish_reason,
           max(cell_value) FILTER (heading = 'status') AS status
    FROM cells LEFT JOIN headings USING (file_path, col_num)
    WHERE row_num > 1
    GROUP BY file_path, row_num
)
SELECT file_path, row_num,
       CASE WHEN serial BETWEEN 1 AND 100000
            THEN TIMESTAMP '1899-12-30' + to_microseconds(round(serial * 86400)::BIGINT * 1000000)
       END AS updated_at,
       website, territory_uid, id, item_scraped_count, finish_reason, status
FROM records
