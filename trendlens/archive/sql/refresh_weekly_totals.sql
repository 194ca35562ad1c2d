WITH deliveries AS (
    SELECT DISTINCT delivery_id, video_id, category_id, week_start, views
    FROM feed WHERE video_id IS NOT NULL AND trending_date IS NOT NULL
),
gains AS (
    SELECT video_id, category_id, week_start, max(views) - min(views) AS gain
    FROM (
        SELECT video_id, category_id, week_start, views FROM dated
        UNION ALL
        SELECT video_id, category_id, week_start, views FROM deliveries
    )
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT week_start AS start_date, category_id, count(*) AS number_of_videos,
       CAST(sum(gain) AS BIGINT) AS total_views,
       week_start IN (SELECT week_start FROM deliveries) AS refreshed
FROM gains GROUP BY week_start, category_id
