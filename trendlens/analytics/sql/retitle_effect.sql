WITH days AS (
    SELECT video_id, trending_date, views, title
    FROM dated WHERE views IS NOT NULL AND title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id, trending_date ORDER BY views DESC, title) = 1
),
gains AS (
    SELECT today.video_id, today.trending_date, today.views - yesterday.views AS gain
    FROM days AS today JOIN days AS yesterday
      ON today.video_id = yesterday.video_id AND today.trending_date = yesterday.trending_date + 1
),
changes AS (
    SELECT video_id, trending_date AS change_date,
           lag(title) OVER (PARTITION BY video_id ORDER BY trending_date) AS old_title,
           title AS new_title
    FROM days QUALIFY old_title <> title
)
SELECT changes.*,
       avg(gain) FILTER (change_date - trending_date BETWEEN 1 AND 3) AS gain_before,
       avg(gain) FILTER (trending_date - change_date BETWEEN 1 AND 3) AS gain_after
FROM changes LEFT JOIN gains USING (video_id) GROUP BY ALL
