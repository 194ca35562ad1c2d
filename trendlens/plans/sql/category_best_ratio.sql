SELECT category_id, category_name,
       row_number() OVER (
           PARTITION BY category_id ORDER BY ratio_likes_dislikes DESC, video_id) AS position,
       video_id, video_title, ratio_likes_dislikes, views
FROM best_rated JOIN categories USING (category_id)
QUALIFY position <= 10
