WITH gains AS (
    SELECT video_id, week_start, max(views) - min(views) AS gain
    FROM dated WHERE views IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
)
SELECT week_start AS start_date,
       row_number() OVER (PARTITION BY week_start ORDER BY sum(gain) DESC, tag) AS position,
       tag, count(*) AS number_of_videos, CAST(sum(gain) AS BIGINT) AS total_views
FROM gains
JOIN (SELECT DISTINCT video_id, week_start, tag FROM tag_pieces WHERE views IS NOT NULL)
     USING (video_id, week_start)
GROUP BY week_start, tag
QUALIFY position <= 10
