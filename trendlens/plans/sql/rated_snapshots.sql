SELECT video_id, category_id, title AS video_title, views,
       likes / nullif(dislikes, 0) AS ratio_likes_dislikes
FROM snapshots WHERE views > 100000
