SELECT channel_title, video_id, trending_date AS peak_date, views,
       row_number() OVER (PARTITION BY channel_title ORDER BY views DESC, video_id) AS position,
       views / nullif(sum(views) OVER (PARTITION BY channel_title), 0) AS channel_share
FROM peaks
