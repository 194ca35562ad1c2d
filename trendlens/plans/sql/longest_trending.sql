WITH ranked AS (
    SELECT video_id, row_number() OVER (ORDER BY count(*) DESC, video_id) AS position,
           list({'date': trending_date, 'likes': likes, 'dislikes': dislikes, 'views': views}
                ORDER BY trending_date, likes, dislikes, views) AS trending_days
    FROM snapshots WHERE video_id IS NOT NULL GROUP BY video_id
    QUALIFY position <= 10
)
SELECT position, video_id, title, description, views AS latest_views, likes AS latest_likes,
       dislikes AS latest_dislikes, trending_days
FROM ranked JOIN snapshots USING (video_id)
QUALIFY row_number() OVER (
    PARTITION BY video_id
    ORDER BY trending_date DESC, views DESC, likes DESC, dislikes DESC, title, description) = 1
