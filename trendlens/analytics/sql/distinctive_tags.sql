WITH counts AS (
    SELECT category_id, tag, count(DISTINCT video_id) AS videos
    FROM tag_pieces WHERE video_id IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL
),
scored AS (
    SELECT *, CAST(sum(videos) OVER (PARTITION BY tag) AS BIGINT) AS all_videos,
           videos * videos / all_videos AS score
    FROM counts
)
SELECT category_id, category_name,
       row_number() OVER (PARTITION BY category_id ORDER BY score DESC, videos DESC, tag)
           AS position,
       tag, videos, all_videos, score
FROM scored LEFT JOIN categories USING (category_id)
QUALIFY position <= 10
