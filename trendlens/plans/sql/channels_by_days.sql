WITH winners AS (
    SELECT video_id, count(*) AS n FROM snapshots WHERE video_id IS NOT NULL GROUP BY video_id
    ORDER BY n DESC, video_id LIMIT 10
)
SELECT row_number() OVER (ORDER BY sum(n) DESC, channel_name) AS position, channel_name,
       CAST(sum(n) AS BIGINT) AS total_trending_days,
       list({'video_id': video_id, 'video_title': title, 'trending_days': n}
            ORDER BY n DESC, video_id, title) AS videos_days
FROM winners
JOIN snapshots USING (video_id)
JOIN (SELECT DISTINCT video_id, channel_title AS channel_name FROM snapshots) USING (video_id)
GROUP BY channel_name
QUALIFY position <= 10
