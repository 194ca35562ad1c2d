WITH RECURSIVE
links AS (
    SELECT a.tag, b.tag AS neighbour, count(*) AS weight
    FROM video_tags AS a JOIN video_tags AS b ON a.video_id = b.video_id AND a.tag <> b.tag
    GROUP BY ALL HAVING count(*) >= 2
),
nodes AS (
    SELECT tag, count(*) AS neighbours, CAST(sum(weight) AS BIGINT) AS strength,
           count(*) OVER () AS n
    FROM links GROUP BY tag
),
scores (iteration, tag, score) AS (
    SELECT 0, tag, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15 / n + 0.85 * sum(score * weight / strength)
    FROM scores JOIN nodes USING (tag) JOIN links USING (tag)
    WHERE iteration < 20 GROUP BY iteration, neighbour, n
)
SELECT tag, neighbours, strength, score FROM nodes JOIN scores USING (tag) WHERE iteration = 20
