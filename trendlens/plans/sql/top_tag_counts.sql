SELECT start_date, tag, count(video_id) AS number_of_videos,
       row_number() OVER (PARTITION BY start_date ORDER BY count(video_id) DESC, tag) AS position
FROM tag_mentions GROUP BY start_date, tag
QUALIFY position <= 10
