SELECT DISTINCT delivery_id, received_at, video_id, trending_date, views, lag_days,
       CASE WHEN video_id IS NULL OR trending_date IS NULL OR views IS NULL THEN 'invalid'
            WHEN lag_days > 2 THEN 'late'
            ELSE 'on_time' END AS route
FROM feed
