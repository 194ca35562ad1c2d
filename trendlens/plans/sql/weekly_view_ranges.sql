SELECT video_id, week_start AS start_date, max(views) - min(views) AS view_range
FROM daily_views JOIN calendar ON day = trending_date GROUP BY ALL
