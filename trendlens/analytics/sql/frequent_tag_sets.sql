WITH RECURSIVE
total AS (SELECT count(DISTINCT video_id) AS n FROM video_tags),
frequent AS (
    SELECT * FROM video_tags
    QUALIFY count(*) OVER (PARTITION BY tag) >= greatest(5, (SELECT n FROM total) / 200)
),
carried (video_id, tag_set, set_size, last_tag) AS (
    SELECT video_id, tag, CAST(1 AS BIGINT), tag FROM frequent
    UNION ALL
    SELECT video_id, tag_set || '|' || tag, set_size + 1, tag
    FROM carried JOIN frequent USING (video_id) WHERE tag > last_tag AND set_size < 4
)
SELECT tag_set, set_size, count(*) AS videos, count(*) / (SELECT n FROM total) AS support
FROM carried WHERE set_size >= 2 GROUP BY tag_set, set_size
HAVING count(*) >= 5 AND 200 * count(*) >= (SELECT n FROM total)
