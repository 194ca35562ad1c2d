SELECT DISTINCT video_id, category_id, category_name
FROM snapshots JOIN categories USING (category_id)
