SELECT start_date, tag, mentions, videos, channels
FROM (SELECT start_date, tag, count(video_id) AS mentions FROM tag_mentions GROUP BY ALL)
JOIN (
    SELECT period_start AS start_date, tag, count(DISTINCT video_id) AS videos,
           count(DISTINCT channel_title) AS channels
    FROM tag_pieces WHERE video_id IS NOT NULL GROUP BY ALL
) USING (start_date, tag)
