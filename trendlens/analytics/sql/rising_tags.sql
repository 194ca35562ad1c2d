WITH counts AS (
    SELECT start_date, tag, count(DISTINCT video_id) AS videos
    FROM tag_mentions WHERE video_id IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT this.*, coalesce(previous.videos, 0) AS previous_videos,
           (this.videos + 1) / (previous_videos + 1) AS growth
    FROM counts AS this LEFT JOIN counts AS previous
      ON this.tag = previous.tag AND this.start_date = previous.start_date + 30
    WHERE this.start_date - 30 IN (SELECT start_date FROM counts)
)
SELECT start_date,
       row_number() OVER (PARTITION BY start_date ORDER BY growth DESC, videos DESC, tag)
           AS position,
       tag, videos, previous_videos, growth
FROM compared WHERE videos > previous_videos
QUALIFY position <= 10
