WITH days AS (
    SELECT video_id, trending_date, title, channel_title, category_id, tags FROM dated
    QUALIFY row_number() OVER (
        PARTITION BY video_id, trending_date
        ORDER BY views DESC, likes DESC, dislikes DESC, title, channel_title, category_id, tags) = 1
),
marked AS (
    SELECT *, [title, channel_title, category_id, tags] IS DISTINCT FROM
              lag([title, channel_title, category_id, tags])
                  OVER (PARTITION BY video_id ORDER BY trending_date) AS changed
    FROM days
),
numbered AS (
    SELECT *,
           count(*) FILTER (changed) OVER (PARTITION BY video_id ORDER BY trending_date) AS version
    FROM marked
)
SELECT video_id, version, min(trending_date) AS valid_from,
       lead(min(trending_date)) OVER (PARTITION BY video_id ORDER BY version) AS valid_to,
       title, channel_title, category_id, tags, count(*) AS days_seen
FROM numbered GROUP BY video_id, version, title, channel_title, category_id, tags
