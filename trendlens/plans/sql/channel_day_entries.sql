WITH winners AS (
    SELECT video_id, count(*) AS trending_days
    FROM snapshots WHERE video_id IS NOT NULL GROUP BY video_id
    ORDER BY trending_days DESC, video_id LIMIT 10
),
entries AS (
    SELECT video_id, title AS video_title, channels.channel_title, trending_days,
           CAST(sum(trending_days) OVER (PARTITION BY channels.channel_title) AS BIGINT) AS total
    FROM winners
    JOIN snapshots USING (video_id)
    JOIN (SELECT DISTINCT video_id, channel_title FROM snapshots) AS channels USING (video_id)
)
SELECT video_id, video_title, dense_rank() OVER (ORDER BY total DESC, channel_title) AS position,
       channel_title, total AS total_trending_days, trending_days
FROM entries QUALIFY position <= 10
