SELECT start_date, start_date + 30 AS end_date,
       row_number() OVER (PARTITION BY start_date ORDER BY count(video_id) DESC, tag) AS position,
       tag, count(video_id) AS number_of_videos,
       list_filter(list(video_id ORDER BY video_id), lambda id: id IS NOT NULL) AS video_ids
FROM tag_mentions GROUP BY start_date, tag
QUALIFY position <= 10
