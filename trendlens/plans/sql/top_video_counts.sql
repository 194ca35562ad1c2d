SELECT row_number() OVER (ORDER BY count(*) DESC, video_id) AS position, video_id,
       count(*) AS num_trending_days
FROM snapshots WHERE video_id IS NOT NULL GROUP BY video_id
QUALIFY position <= 10
