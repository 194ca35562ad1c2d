SELECT video_id,
       {'date': trending_date, 'likes': likes, 'dislikes': dislikes, 'views': views} AS trending_day
FROM snapshots
