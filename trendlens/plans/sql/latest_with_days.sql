WITH latest AS (
    SELECT video_id, trending_date, title, views, likes, dislikes, description FROM dated
    QUALIFY row_number() OVER (
        PARTITION BY video_id
        ORDER BY trending_date DESC, views DESC, likes DESC, dislikes DESC, title, description) = 1
),
lists AS (
    SELECT video_id,
           list({'date': trending_date, 'likes': likes, 'dislikes': dislikes, 'views': views}
                ORDER BY trending_date) AS trending_days
    FROM daily_readings GROUP BY video_id
)
SELECT * FROM latest JOIN lists USING (video_id)
