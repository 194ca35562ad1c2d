WITH RECURSIVE
counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS videos FROM video_tags),
links AS (
    SELECT a.tag AS voter, b.tag AS target, count(*) AS weight
    FROM counted AS a JOIN counted AS b ON a.video_id = b.video_id AND a.tag <> b.tag
    GROUP BY a.tag, b.tag, a.videos, b.videos
    HAVING count(*) >= 3 AND 10 * count(*) >= a.videos + b.videos - count(*)
),
votes AS (SELECT * FROM links UNION ALL SELECT voter, voter, max(weight) FROM links GROUP BY voter),
held (iteration, tag, label) AS (
    SELECT DISTINCT 0, voter, voter FROM links
    UNION ALL
    SELECT iteration + 1, target, first(label ORDER BY total DESC, label)
    FROM (
        SELECT iteration, target, label, sum(weight) AS total
        FROM held JOIN votes ON tag = voter WHERE iteration < 10 GROUP BY ALL
    )
    GROUP BY iteration, target
)
SELECT tag, label AS community, count(*) OVER (PARTITION BY label) AS community_size
FROM held WHERE iteration = 10
