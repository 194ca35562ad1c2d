WITH RECURSIVE
used AS (SELECT * FROM snapshots WHERE channel_title IS NOT NULL AND video_id IS NOT NULL),
appearances AS (SELECT DISTINCT channel_title, video_id FROM used),
links AS (
    SELECT DISTINCT a.channel_title AS here, b.channel_title AS there
    FROM appearances AS a JOIN appearances AS b USING (video_id)
),
reachable (here, there) AS (
    SELECT * FROM links
    UNION
    SELECT reachable.here, links.there FROM reachable JOIN links ON reachable.there = links.here
),
titles AS (
    SELECT here AS channel_title, min(there) AS group_title, count(*) AS group_size
    FROM reachable GROUP BY here
),
grouped AS (SELECT * FROM used JOIN titles USING (channel_title))
SELECT channel_title, group_title, group_size, current_title, group_videos, group_views
FROM titles
JOIN (
    SELECT group_title,
           first(channel_title ORDER BY trending_date DESC, channel_title) AS current_title
    FROM grouped GROUP BY group_title
) USING (group_title)
JOIN (
    SELECT group_title, count(*) AS group_videos, CAST(sum(peak) AS BIGINT) AS group_views
    FROM (SELECT group_title, video_id, max(views) AS peak FROM grouped GROUP BY ALL)
    GROUP BY group_title
) USING (group_title)
