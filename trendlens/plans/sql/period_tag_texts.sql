SELECT DISTINCT video_id, period_start AS start_date, replace(tags, '"', '') AS tags
FROM snapshots WHERE trending_date IS NOT NULL AND tags IS NOT NULL
