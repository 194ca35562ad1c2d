SELECT video_id, count(*) AS num_trending_days
FROM snapshots WHERE video_id IS NOT NULL GROUP BY ALL
