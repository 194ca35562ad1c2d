WITH videos AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, video_id) AS position, video_id,
           first(views ORDER BY trending_date DESC, views DESC) AS amount, count(*) AS n
    FROM exports WHERE video_id IS NOT NULL GROUP BY video_id
    QUALIFY position <= 10
),
gains AS (
    SELECT video_id, category_id, week_start, max(views) - min(views) AS gain
    FROM exports WHERE video_id IS NOT NULL AND trending_date IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 2
),
weeks AS (
    SELECT week_start, sum(gain) AS amount, count(*) AS n
    FROM gains GROUP BY week_start, category_id
    QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY amount DESC, category_id) = 1
),
mentions AS (
    SELECT video_id, period_start, unnest(string_split(tags, '|')) AS tag
    FROM (
        SELECT DISTINCT video_id, period_start, replace(tags, '"', '') AS tags
        FROM exports WHERE trending_date IS NOT NULL
    )
),
top_tags AS (
    SELECT period_start, count(video_id) AS amount FROM mentions GROUP BY period_start, tag
    QUALIFY row_number() OVER (PARTITION BY period_start ORDER BY amount DESC, tag) <= 10
),
by_views AS (
    SELECT row_number() OVER (ORDER BY sum(peak) DESC, channel_title) AS position, channel_title,
           sum(peak) AS amount, count(*) AS n
    FROM (SELECT channel_title, video_id, max(views) AS peak FROM exports GROUP BY ALL)
    GROUP BY channel_title QUALIFY position <= 20
),
by_days AS (
    SELECT row_number() OVER (ORDER BY sum(n * n) DESC, channel_title) AS place, channel_title,
           sum(n * n) AS amount, sum(n) AS entries
    FROM videos JOIN (SELECT DISTINCT video_id, channel_title FROM exports) USING (video_id)
    GROUP BY channel_title QUALIFY place <= 10
),
rated AS (
    SELECT video_id, category_id, views, likes / nullif(dislikes, 0) AS ratio
    FROM exports WHERE views > 100000
    QUALIFY row_number() OVER (
        PARTITION BY video_id ORDER BY ratio DESC, views DESC, category_id) = 1
),
top_rated AS (
    SELECT category_id, views FROM rated
    WHERE category_id IN (
        SELECT unnest(json_extract_string(content, '$.items[*].id'))
        FROM category_files WHERE market = 'xa')
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY ratio DESC, video_id) <= 10
),
entries (report, position, label, amount, children) AS (
    SELECT 'top_trending_videos', * FROM videos
    UNION ALL
    SELECT 'most_popular_categories', row_number() OVER (ORDER BY week_start DESC),
           CAST(week_start AS VARCHAR), amount, n
    FROM weeks
    UNION ALL
    SELECT 'most_used_tags', row_number() OVER (ORDER BY period_start),
           CAST(period_start AS VARCHAR), sum(amount), count(*)
    FROM top_tags GROUP BY period_start
    UNION ALL
    SELECT 'top_channels_by_number_of_views', * FROM by_views
    UNION ALL
    SELECT 'top_channels_by_trending_days', * FROM by_days
    UNION ALL
    SELECT 'top_category_videos_by_ratio_likes_dislikes', row_number() OVER (ORDER BY category_id),
           category_id, sum(views), count(*)
    FROM top_rated GROUP BY category_id
)
SELECT report, position, label, CAST(amount AS BIGINT) AS amount,
       CAST(children AS BIGINT) AS children
FROM entries
