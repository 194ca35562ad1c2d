WITH charts AS (
    SELECT *, dense_rank() OVER (ORDER BY trending_date) AS chart,
           min(trending_date) OVER (PARTITION BY video_id) AS debut
    FROM (SELECT DISTINCT video_id, trending_date FROM dated)
),
exits AS (
    SELECT earlier.chart + 1 AS chart, count(*) AS videos
    FROM charts AS earlier ANTI JOIN charts AS later
      ON earlier.video_id = later.video_id AND earlier.chart + 1 = later.chart
    GROUP BY ALL
)
SELECT today.trending_date, count(*) AS videos,
       count(*) FILTER (today.debut = today.trending_date) AS entered,
       count(previous.video_id) AS stayed,
       count(*) FILTER (today.debut < today.trending_date AND previous.video_id IS NULL)
           AS came_back,
       coalesce(any_value(exits.videos), 0) AS dropped
FROM charts AS today
LEFT JOIN charts AS previous
       ON today.video_id = previous.video_id AND today.chart = previous.chart + 1
LEFT JOIN exits ON exits.chart = today.chart
GROUP BY today.trending_date
