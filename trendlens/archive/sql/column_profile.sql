WITH names AS (
    SELECT unnest(['video_id', 'trending_date', 'title', 'channel_title', 'category_id', 'tags',
                   'views', 'likes', 'dislikes', 'description']) AS column_name
),
cells AS (
    SELECT column_name, value,
           CASE WHEN column_name = 'trending_date' THEN value IN (SELECT written FROM calendar)
                WHEN column_name IN ('views', 'likes', 'dislikes')
                THEN TRY_CAST(regexp_extract(value, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) IS NOT NULL
                ELSE true END AS readable
    FROM trending_snapshots UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT names.column_name, count(cells.column_name) AS row_count,
       count(cells.column_name) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count,
       count(value) FILTER (NOT readable) AS unreadable_count,
       count(DISTINCT value) AS distinct_count, max(length(value)) AS max_length
FROM names LEFT JOIN cells ON names.column_name = cells.column_name
GROUP BY names.column_name
