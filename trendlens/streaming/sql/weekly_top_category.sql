WITH gains AS (
    SELECT video_id, category_id, week_start, max(views) - min(views) AS gain
    FROM feed WHERE video_id IS NOT NULL AND trending_date IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT delivery_id) >= 2
)
SELECT week_start AS start_date, week_start + 6 AS end_date, category_id, category_name,
       count(*) AS number_of_videos, CAST(sum(gain) AS BIGINT) AS total_views
FROM gains LEFT JOIN categories USING (category_id)
GROUP BY week_start, category_id, category_name
QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY total_views DESC, category_id) = 1
