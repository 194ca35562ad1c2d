WITH variants AS (
    SELECT * EXCLUDE (week_start, period_start), count(*) AS n FROM dated GROUP BY ALL
)
SELECT * EXCLUDE (n), CAST(sum(n) OVER same_day AS BIGINT) AS readings,
       count(*) OVER same_day > 1 AS conflicting
FROM variants
WINDOW same_day AS (PARTITION BY video_id, trending_date)
QUALIFY row_number() OVER (
    PARTITION BY video_id, trending_date
    ORDER BY views DESC, likes DESC, dislikes DESC,
             title, channel_title, category_id, tags, description) = 1
