WITH winners AS (
    SELECT video_id, count(*) AS num_trending_days
    FROM snapshots WHERE video_id IS NOT NULL GROUP BY video_id
    ORDER BY num_trending_days DESC, video_id LIMIT 10
)
SELECT video_id, num_trending_days, title, description,
       {'date': trending_date, 'likes': likes, 'dislikes': dislikes, 'views': views} AS trending_day
FROM winners JOIN snapshots USING (video_id)
