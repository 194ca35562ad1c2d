WITH numbered AS (
    SELECT *, trending_date - DATE '2000-01-01'
              - dense_rank() OVER (PARTITION BY video_id ORDER BY trending_date) AS island
    FROM dated
),
streaks AS (
    SELECT video_id, min(trending_date) AS start_date, max(trending_date) AS end_date,
           max(views) - min(views) AS views_gained
    FROM numbered GROUP BY video_id, island
)
SELECT video_id, row_number() OVER in_order AS streak, start_date, end_date,
       end_date - start_date + 1 AS streak_days,
       start_date - lag(end_date) OVER in_order - 1 AS days_away, views_gained
FROM streaks WINDOW in_order AS (PARTITION BY video_id ORDER BY start_date)
