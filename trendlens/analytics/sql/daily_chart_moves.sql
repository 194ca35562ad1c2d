WITH charts AS (
    SELECT trending_date, video_id, views,
           row_number() OVER (PARTITION BY trending_date ORDER BY views DESC, video_id) AS position
    FROM daily_views
)
SELECT today.*, yesterday.position AS previous_position,
       yesterday.position - today.position AS places_climbed,
       min(today.position) OVER (PARTITION BY today.video_id ORDER BY today.trending_date)
           AS best_position
FROM charts AS today LEFT JOIN charts AS yesterday
  ON today.video_id = yesterday.video_id AND today.trending_date = yesterday.trending_date + 1
