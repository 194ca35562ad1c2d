SELECT snapshots.* EXCLUDE (week_start, period_start), category_name
FROM snapshots LEFT JOIN categories USING (category_id)
WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY video_id
    ORDER BY trending_date DESC, views DESC, likes DESC, dislikes DESC,
             title, description, channel_title, category_id, tags) = 1
