WITH peak_deliveries AS (
    SELECT * FROM feed
    QUALIFY row_number() OVER (
        PARTITION BY channel_title, video_id ORDER BY views DESC, trending_date DESC) = 1
)
SELECT row_number() OVER (ORDER BY sum(views) DESC, channel_title) AS position,
       channel_title AS channel_name, min(trending_date) AS start_date,
       max(trending_date) AS end_date, CAST(sum(views) AS BIGINT) AS total_views,
       count(*) AS videos
FROM peak_deliveries GROUP BY channel_title
QUALIFY position <= 20
