WITH days AS (
    SELECT video_id, first_date + CAST(unnest(range(last_date - first_date + 1)) AS INTEGER) AS day
    FROM (
        SELECT video_id, min(trending_date) AS first_date, max(trending_date) AS last_date
        FROM daily_views GROUP BY video_id
    )
)
SELECT days.video_id, day AS calendar_date, earlier.trending_date = day AS observed,
       earlier.views AS last_known_views,
       earlier.views + CAST(later.views - earlier.views AS DOUBLE) * (day - earlier.trending_date)
           / greatest(later.trending_date - earlier.trending_date, 1) AS estimated_views
FROM days
ASOF JOIN daily_views AS earlier
  ON days.video_id = earlier.video_id AND day >= earlier.trending_date
ASOF JOIN daily_views AS later
  ON days.video_id = later.video_id AND day <= later.trending_date
