SELECT start_date, tag, count(video_id) AS number_of_videos FROM tag_mentions GROUP BY ALL
