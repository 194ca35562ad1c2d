WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY channel_title) AS size
    FROM (SELECT DISTINCT channel_title, tag FROM tag_pieces WHERE channel_title IS NOT NULL)
    QUALIFY size >= 10
)
SELECT a.channel_title AS channel_a, b.channel_title AS channel_b, a.size AS tags_a,
       b.size AS tags_b, count(*) AS shared_tags,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets AS a JOIN sets AS b ON a.tag = b.tag AND a.channel_title < b.channel_title
GROUP BY a.channel_title, b.channel_title, a.size, b.size
HAVING similarity >= 0.5
