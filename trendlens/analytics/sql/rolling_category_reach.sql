WITH used AS (SELECT * FROM dated WHERE category_id IS NOT NULL)
SELECT category_id, end_date, count(DISTINCT video_id) AS videos,
       count(DISTINCT channel_title) AS channels,
       count(DISTINCT (video_id, trending_date)) AS video_days
FROM (SELECT *, trending_date + CAST(unnest(range(7)) AS INTEGER) AS end_date FROM used)
WHERE end_date <= (SELECT max(trending_date) FROM used)
GROUP BY category_id, end_date
