SELECT video_id,
       list({'date': trending_date, 'likes': likes, 'dislikes': dislikes, 'views': views}
            ORDER BY trending_date) AS trending_days
FROM daily_readings GROUP BY video_id
