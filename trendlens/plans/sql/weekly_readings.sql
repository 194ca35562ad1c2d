SELECT video_id, category_id, week_start AS start_date, trending_date, views FROM dated
