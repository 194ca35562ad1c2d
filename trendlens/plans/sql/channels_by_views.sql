SELECT row_number() OVER (ORDER BY sum(views) DESC, channel_title) AS position,
       channel_title AS channel_name, min(trending_date) AS start_date,
       max(trending_date) AS end_date, CAST(sum(views) AS BIGINT) AS total_views,
       list({'video_id': video_id, 'views': views} ORDER BY video_id) AS videos_views
FROM peaks GROUP BY channel_title
QUALIFY position <= 20
