SELECT video_id, category_id, start_date, start_date + 6 AS end_date, readings AS snapshots,
       min_views, max_views, views_gained
FROM weekly_gains
