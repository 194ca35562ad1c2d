WITH documents AS (
    SELECT market, json_extract(if(json_valid(content), content, '{}'), '$.items[*]') AS items
    FROM category_files
)
SELECT market, position, item ->> '$.id' AS id, item ->> '$.snippet.title' AS title,
       CAST(item ->> '$.snippet.assignable' AS BOOLEAN) AS assignable
FROM (
    SELECT market, generate_subscripts(items, 1) AS position, unnest(items) AS item FROM documents
)
