SELECT video_id, category_id, start_date, readings FROM weekly_gains
