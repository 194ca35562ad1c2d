SELECT video_id, trending_date, title, views, likes, dislikes, description
FROM snapshots WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY video_id
    ORDER BY trending_date DESC, views DESC, likes DESC, dislikes DESC, title, description) = 1
