WITH entries AS (
    SELECT category_id, category_name,
           list(struct_pack(video_id, video_title, ratio_likes_dislikes, views)
                ORDER BY ratio_likes_dislikes DESC, video_id)[:10] AS videos
    FROM best_rated JOIN categories USING (category_id) GROUP BY category_id, category_name
)
SELECT coalesce(list(struct_pack(category_id, category_name, videos) ORDER BY category_id), [])
           AS categories
FROM entries
