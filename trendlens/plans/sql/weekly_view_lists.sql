SELECT video_id, week_start AS start_date, list(views ORDER BY views) AS daily_views
FROM daily_views JOIN calendar ON day = trending_date GROUP BY ALL
