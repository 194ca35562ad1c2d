SELECT DISTINCT video_id, category_id, category_name
FROM snapshots LEFT JOIN categories USING (category_id)
