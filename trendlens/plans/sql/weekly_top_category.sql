WITH winners AS (
    SELECT start_date, category_id, count(*) AS number_of_videos,
           CAST(sum(views_gained) AS BIGINT) AS total_views,
           list(video_id ORDER BY video_id) AS video_ids
    FROM weekly_gains GROUP BY start_date, category_id
    QUALIFY row_number() OVER (PARTITION BY start_date ORDER BY total_views DESC, category_id) = 1
)
SELECT row_number() OVER (ORDER BY start_date DESC) AS position, start_date,
       start_date + 6 AS end_date, category_id, category_name, number_of_videos, total_views,
       video_ids
FROM winners LEFT JOIN categories USING (category_id)
