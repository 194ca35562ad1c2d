SELECT video_id, views, likes, dislikes,
       TRY_CAST(regexp_extract(views, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS views_read,
       TRY_CAST(regexp_extract(likes, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS likes_read,
       TRY_CAST(regexp_extract(dislikes, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS dislikes_read
FROM trending_snapshots
