SELECT * EXCLUDE (week_start, period_start),
       CASE WHEN coalesce(video_id, '') = '' THEN 'no_video_id'
            WHEN trending_date IS NULL THEN 'bad_date'
            WHEN views IS NULL OR likes IS NULL OR dislikes IS NULL THEN 'bad_counter'
            WHEN views < 0 OR likes < 0 OR dislikes < 0 THEN 'negative_counter'
       END AS reject_reason
FROM snapshots
