WITH pieces AS (
    SELECT video_id, period_start, unnest(string_split(replace(tags, '"', ''), '|')) AS tag
    FROM feed WHERE video_id IS NOT NULL AND trending_date IS NOT NULL
)
SELECT period_start AS start_date, period_start + 30 AS end_date,
       row_number() OVER (PARTITION BY period_start ORDER BY count(DISTINCT video_id) DESC, tag)
           AS position,
       tag, count(DISTINCT video_id) AS number_of_videos
FROM pieces GROUP BY period_start, tag
QUALIFY position <= 10
