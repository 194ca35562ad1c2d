SELECT video_id, tag, min(trending_date) AS first_date, max(trending_date) AS last_date,
       count(DISTINCT trending_date) AS days_used
FROM tag_pieces WHERE video_id IS NOT NULL GROUP BY video_id, tag
