WITH names AS (
    SELECT market, item ->> '$.id' AS category_id, item ->> '$.snippet.title' AS category_name
    FROM (
        SELECT market,
               unnest(json_extract(if(json_valid(content), content, '{}'), '$.items[*]')) AS item
        FROM category_files
    )
)
SELECT market, category_id, count(*) AS snapshots, category_name
FROM export_records LEFT JOIN names USING (market, category_id) GROUP BY ALL
