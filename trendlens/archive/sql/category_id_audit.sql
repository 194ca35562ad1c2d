WITH used AS (
    SELECT category_id AS id, count(*) AS row_count, count(DISTINCT video_id) AS video_count
    FROM trending_snapshots GROUP BY category_id
)
SELECT coalesce(id, listed.category_id) AS category_id, category_name,
       CASE WHEN id IS NULL AND listed.category_id IS NULL THEN 'missing'
            WHEN listed.category_id IS NULL THEN 'unlisted'
            WHEN row_count IS NULL THEN 'unused'
            WHEN NOT assignable THEN 'not_assignable'
            ELSE 'ok' END AS status,
       coalesce(row_count, 0) AS snapshots, coalesce(video_count, 0) AS videos
FROM used FULL JOIN categories AS listed ON id = listed.category_id
