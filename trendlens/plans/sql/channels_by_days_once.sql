WITH entries AS (
    SELECT channel_title AS channel_name, video_id, count(*) AS n,
           first(title ORDER BY trending_date DESC, views DESC, likes DESC, dislikes DESC, title)
               AS video_title
    FROM snapshots WHERE video_id IS NOT NULL GROUP BY channel_title, video_id
)
SELECT row_number() OVER (ORDER BY sum(n) DESC, channel_name) AS position, channel_name,
       CAST(sum(n) AS BIGINT) AS total_trending_days,
       list({'video_id': video_id, 'video_title': video_title, 'trending_days': n}
            ORDER BY n DESC, video_id) AS videos_days
FROM entries GROUP BY channel_name
QUALIFY position <= 10
