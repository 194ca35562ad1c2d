SELECT file_name, video_id, trending_date, title, channel_title, category_id, tags, views, likes,
       dislikes, description
FROM exports WHERE video_id IS NOT NULL AND trending_date IS NOT NULL
