WITH used AS (SELECT * FROM dated WHERE channel_title IS NOT NULL AND views IS NOT NULL),
so_far AS (
    SELECT as_of_date, channel_title, video_id, max(views) AS peak
    FROM (SELECT DISTINCT week_start + 6 AS as_of_date FROM used)
    JOIN used ON trending_date <= as_of_date
    GROUP BY ALL
)
SELECT as_of_date,
       row_number() OVER (PARTITION BY as_of_date ORDER BY sum(peak) DESC, channel_title)
           AS position,
       channel_title, CAST(sum(peak) AS BIGINT) AS total_views, count(*) AS videos
FROM so_far GROUP BY as_of_date, channel_title
QUALIFY position <= 20
