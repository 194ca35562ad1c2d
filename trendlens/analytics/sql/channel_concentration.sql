WITH videos AS (
    SELECT category_id, channel_title, video_id, max(views) AS peak
    FROM snapshots
    WHERE views > 0 AND category_id IS NOT NULL AND channel_title IS NOT NULL
      AND video_id IS NOT NULL
    GROUP BY ALL
),
channels AS (
    SELECT category_id, sum(peak) AS total, count(*) OVER category AS n,
           sum(sum(peak)) OVER category AS s,
           row_number() OVER (PARTITION BY category_id ORDER BY sum(peak)) AS i
    FROM videos GROUP BY category_id, channel_title
    WINDOW category AS (PARTITION BY category_id)
)
SELECT category_id, n AS channels, CAST(s AS BIGINT) AS total_views,
       sum(total) FILTER (i > n - 10) / s AS top_ten_share, sum((total / s) ^ 2) AS hhi,
       sum((2 * i - n - 1) * total) / (n * s) AS gini
FROM channels GROUP BY category_id, n, s
