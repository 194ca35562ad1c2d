WITH counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS videos FROM video_tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS shared_videos, a.videos AS videos_a,
       b.videos AS videos_b,
       count(*) * (SELECT count(DISTINCT video_id) FROM video_tags) / (a.videos * b.videos) AS lift
FROM counted AS a JOIN counted AS b ON a.video_id = b.video_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.videos, b.videos
HAVING count(*) >= 5
