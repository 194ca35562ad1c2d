WITH gains AS (
    SELECT video_id, trending_date, views,
           trending_date - lag(trending_date) OVER timeline AS days_since_previous,
           views - lag(views) OVER timeline AS views_gain,
           likes - lag(likes) OVER timeline AS likes_gain,
           dislikes - lag(dislikes) OVER timeline AS dislikes_gain
    FROM daily_readings WINDOW timeline AS (PARTITION BY video_id ORDER BY trending_date)
)
SELECT *, coalesce(views_gain < 0 OR likes_gain < 0 OR dislikes_gain < 0, false) AS counter_fell
FROM gains
