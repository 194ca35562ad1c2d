SELECT * EXCLUDE (skipped) REPLACE (videos_days[skipped + 1:skipped + 1000] AS videos_days),
       skipped // 1000 + 1 AS page
FROM (
    SELECT *, unnest(range(0, greatest(len(videos_days), 1), 1000)) AS skipped
    FROM $channels_by_days_once
)
