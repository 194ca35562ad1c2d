calendar AS (
    SELECT strftime(day, '%y.%d.%m') AS written, day,
           day - CAST(isodow(day) - 1 AS INTEGER) AS week_start,
           day - CAST((day - DATE '1970-01-01') % 30 AS INTEGER) AS period_start
    FROM (SELECT DATE '2000-01-01' + CAST(n AS INTEGER) AS day FROM range(36525) AS days(n))
),
export_fields AS (
    SELECT file_name, market,
           list_transform(
               regexp_extract_all(record || ',', '((?:"[^"]*")+|[^",]*),', 1),
               lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
           ) AS f
    FROM (
        SELECT file_name, market,
               unnest(regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS record
        FROM snapshot_files
    )
),
export_records AS (
    SELECT file_name, market, f[1] AS video_id, f[2] AS trending_date, f[3] AS title,
           f[4] AS channel_title, f[5] AS category_id, f[6] AS uploaded, f[7] AS tags,
           f[8] AS views, f[9] AS likes, f[10] AS dislikes, f[11] AS replies,
           f[12] AS picture_url, f[13] AS description
    FROM export_fields
),
snapshots AS (
    SELECT raw.* REPLACE (
               day AS trending_date,
               TRY_CAST(regexp_extract(views, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS views,
               TRY_CAST(regexp_extract(likes, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS likes,
               TRY_CAST(regexp_extract(dislikes, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS dislikes
           ), week_start, period_start
    FROM trending_snapshots AS raw LEFT JOIN calendar ON written = raw.trending_date
),
feed AS (
    SELECT raw.* REPLACE (
               day AS trending_date,
               TRY_CAST(regexp_extract(views, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS views,
               TRY_CAST(regexp_extract(likes, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS likes,
               TRY_CAST(regexp_extract(dislikes, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS dislikes
           ), week_start, period_start,
           CAST(make_timestamp(epoch_us(received_at)) AS DATE) - day AS lag_days
    FROM snapshot_feed AS raw LEFT JOIN calendar ON written = raw.trending_date
),
exports AS (
    SELECT raw.* REPLACE (
               day AS trending_date,
               TRY_CAST(regexp_extract(views, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS views,
               TRY_CAST(regexp_extract(likes, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS likes,
               TRY_CAST(regexp_extract(dislikes, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS dislikes
           ), week_start, period_start
    FROM export_records AS raw LEFT JOIN calendar ON written = raw.trending_date
),
categories AS (
    SELECT item.id AS category_id, item.snippet.title AS category_name, item.snippet.assignable
    FROM (SELECT unnest(items) AS item FROM category_list)
),
dated AS (
    SELECT * FROM snapshots WHERE video_id IS NOT NULL AND trending_date IS NOT NULL
),
daily_views AS (
    SELECT video_id, trending_date, max(views) AS views
    FROM dated WHERE views IS NOT NULL GROUP BY ALL
),
daily_readings AS (
    SELECT video_id, trending_date, views, likes, dislikes FROM dated
    QUALIFY row_number() OVER (
        PARTITION BY video_id, trending_date ORDER BY views DESC, likes DESC, dislikes DESC) = 1
),
weekly_gains AS (
    SELECT video_id, category_id, week_start AS start_date, count(*) AS readings,
           min(views) AS min_views, max(views) AS max_views,
           max(views) - min(views) AS views_gained
    FROM dated GROUP BY ALL HAVING count(*) >= 2
),
weekly_totals AS (
    SELECT start_date, category_id, count(*) AS number_of_videos,
           CAST(sum(views_gained) AS BIGINT) AS total_views
    FROM weekly_gains GROUP BY ALL
),
peaks AS (
    SELECT channel_title, video_id, trending_date, views FROM snapshots
    QUALIFY row_number() OVER (
        PARTITION BY channel_title, video_id ORDER BY views DESC, trending_date DESC) = 1
),
best_rated AS (
    SELECT video_id, category_id, title AS video_title, views,
           likes / nullif(dislikes, 0) AS ratio_likes_dislikes
    FROM snapshots WHERE views > 100000
    QUALIFY row_number() OVER (
        PARTITION BY video_id
        ORDER BY ratio_likes_dislikes DESC, views DESC, category_id, title) = 1
),
tag_pieces AS (
    SELECT * EXCLUDE (title, description),
           unnest(string_split(replace(tags, '"', ''), '|')) AS tag
    FROM snapshots
),
tag_mentions AS (
    SELECT video_id, start_date, unnest(string_split(tags, '|')) AS tag
    FROM (
        SELECT DISTINCT video_id, period_start AS start_date, replace(tags, '"', '') AS tags
        FROM snapshots WHERE trending_date IS NOT NULL
    )
),
video_tags AS (
    SELECT DISTINCT video_id, tag FROM tag_pieces WHERE video_id IS NOT NULL
)
