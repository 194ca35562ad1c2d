WITH debuts AS (
    SELECT market, video_id, min(trending_date) AS debut,
           count(*) OVER (PARTITION BY market) AS videos
    FROM exports WHERE video_id IS NOT NULL AND trending_date IS NOT NULL GROUP BY market, video_id
)
SELECT a.market AS market_a, b.market AS market_b, count(*) AS shared_videos,
       count(*) / (a.videos + b.videos - count(*)) AS overlap,
       count(*) FILTER (a.debut < b.debut) AS a_first,
       count(*) FILTER (b.debut < a.debut) AS b_first, avg(b.debut - a.debut) AS mean_lag_days
FROM debuts AS a JOIN debuts AS b ON a.video_id = b.video_id AND a.market < b.market
GROUP BY a.market, b.market, a.videos, b.videos
