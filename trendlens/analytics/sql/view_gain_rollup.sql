WITH days AS (
    SELECT * FROM dated WHERE views IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY video_id, trending_date ORDER BY views DESC, category_id, channel_title) = 1
),
gains AS (
    SELECT *, views - lag(views) OVER (PARTITION BY video_id ORDER BY trending_date) AS gain
    FROM days QUALIFY gain IS NOT NULL
)
SELECT 3 - grouping(week_start) - grouping(category_id) - grouping(channel_title) AS depth,
       week_start AS start_date, category_id, channel_title,
       CAST(sum(gain) AS BIGINT) AS views_gained, count(DISTINCT video_id) AS videos
FROM gains GROUP BY ROLLUP (week_start, category_id, channel_title) HAVING count(*) > 0
