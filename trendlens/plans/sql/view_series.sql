SELECT video_id, list(trending_date ORDER BY trending_date) AS dates,
       list(views ORDER BY trending_date) AS views
FROM daily_readings GROUP BY video_id
