WITH winners AS (
    SELECT video_id, row_number() OVER (ORDER BY count(*) DESC, video_id) AS position,
           count(*) AS num_trending_days
    FROM snapshots WHERE video_id IS NOT NULL GROUP BY video_id
    QUALIFY position <= 10
)
SELECT * EXCLUDE (week_start, period_start) FROM snapshots JOIN winners USING (video_id)
