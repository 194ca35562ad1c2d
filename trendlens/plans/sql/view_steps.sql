WITH readings AS (
    SELECT *, lead(views) OVER (PARTITION BY video_id ORDER BY trending_date) AS next_views
    FROM daily_readings
)
SELECT video_id, list({'views': views, 'next_views': next_views} ORDER BY trending_date) AS steps
FROM readings GROUP BY video_id
