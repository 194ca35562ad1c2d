SELECT video_id, delivery_id, trending_date, title, channel_title, category_id, views, likes,
       dislikes, min(trending_date) OVER (PARTITION BY video_id) AS first_date,
       max(views) OVER (PARTITION BY video_id) AS peak_views
FROM feed WHERE video_id IS NOT NULL AND trending_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY video_id ORDER BY trending_date DESC, received_at DESC, delivery_id DESC) = 1
