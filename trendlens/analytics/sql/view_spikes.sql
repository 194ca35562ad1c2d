WITH gains AS (
    SELECT today.video_id, today.trending_date, today.views - yesterday.views AS gain
    FROM daily_views AS today JOIN daily_views AS yesterday
      ON today.video_id = yesterday.video_id AND today.trending_date = yesterday.trending_date + 1
),
compared AS (
    SELECT today.*, median(CAST(earlier.gain AS DOUBLE)) AS baseline, count(*) AS baseline_days
    FROM gains AS today JOIN gains AS earlier
      ON today.video_id = earlier.video_id
     AND today.trending_date - earlier.trending_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT *, gain / baseline AS factor
FROM compared WHERE baseline_days >= 3 AND baseline > 0 AND gain > 5 * baseline
