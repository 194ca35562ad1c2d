SELECT *,
       row_number() OVER (
           PARTITION BY category_id ORDER BY ratio_likes_dislikes DESC, video_id) AS position
FROM best_rated QUALIFY position <= 10
