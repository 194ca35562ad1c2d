WITH numbered AS (
    SELECT *, trending_date - DATE '2000-01-01'
              - dense_rank() OVER (PARTITION BY video_id ORDER BY trending_date) AS island
    FROM feed WHERE video_id IS NOT NULL AND trending_date IS NOT NULL
)
SELECT video_id, min(trending_date) AS start_date, max(trending_date) AS end_date,
       count(DISTINCT trending_date) AS streak_days, max(views) AS peak_views
FROM numbered GROUP BY video_id, island
