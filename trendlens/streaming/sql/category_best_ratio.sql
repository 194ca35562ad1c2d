WITH best_deliveries AS (
    SELECT *, likes / nullif(dislikes, 0) AS ratio FROM feed WHERE views > 100000
    QUALIFY row_number() OVER (
        PARTITION BY video_id ORDER BY ratio DESC, views DESC, category_id, title) = 1
)
SELECT category_id, category_name,
       row_number() OVER (PARTITION BY category_id ORDER BY ratio DESC, video_id) AS position,
       video_id, title AS video_title, ratio AS ratio_likes_dislikes, views
FROM best_deliveries JOIN categories USING (category_id)
QUALIFY position <= 10
