WITH histories AS (
    SELECT video_id,
           list({'date': trending_date, 'likes': likes, 'dislikes': dislikes, 'views': views}
                ORDER BY trending_date, likes, dislikes, views) AS trending_days
    FROM snapshots GROUP BY video_id
)
SELECT video_id, title, description, views AS latest_views, likes AS latest_likes,
       dislikes AS latest_dislikes, trending_days
FROM histories JOIN (
    SELECT * FROM snapshots
    QUALIFY row_number() OVER (
        PARTITION BY video_id
        ORDER BY trending_date DESC, views DESC, likes DESC, dislikes DESC, title, description) = 1
) USING (video_id)
