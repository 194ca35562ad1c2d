SELECT *,
       CASE WHEN ratio_likes_dislikes IS NOT NULL THEN cume_dist() OVER (
           PARTITION BY category_id, ratio_likes_dislikes IS NULL ORDER BY ratio_likes_dislikes)
       END AS percentile
FROM best_rated
