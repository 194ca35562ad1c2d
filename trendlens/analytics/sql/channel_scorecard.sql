WITH videos AS (
    SELECT channel_title, video_id, count(DISTINCT trending_date) AS days,
           min(trending_date) AS first_day, max(trending_date) AS last_day,
           first({'views': views, 'likes': likes, 'dislikes': dislikes}
                 ORDER BY views DESC, trending_date DESC, likes DESC, dislikes DESC) AS peak
    FROM snapshots WHERE channel_title IS NOT NULL AND video_id IS NOT NULL
    GROUP BY channel_title, video_id
)
SELECT channel_title, count(*) AS videos, CAST(sum(days) AS BIGINT) AS video_days,
       min(first_day) AS first_date, max(last_day) AS last_date,
       CAST(sum(peak.views) AS BIGINT) AS total_views,
       median(CAST(peak.views AS DOUBLE)) AS median_views,
       sum(peak.likes) / nullif(sum(peak.dislikes), 0) AS ratio_likes_dislikes,
       first(video_id ORDER BY peak.views DESC, video_id) AS top_video_id
FROM videos GROUP BY channel_title
