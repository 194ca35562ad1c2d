SELECT * EXCLUDE (skipped) REPLACE (video_ids[skipped + 1:skipped + 1000] AS video_ids),
       skipped // 1000 + 1 AS page
FROM (
    SELECT *, unnest(range(0, greatest(len(video_ids), 1), 1000)) AS skipped
    FROM $period_top_tags_once
)
