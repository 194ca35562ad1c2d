WITH archived AS (
    SELECT * EXCLUDE (week_start, period_start) FROM dated
    QUALIFY row_number() OVER (
        PARTITION BY video_id, trending_date
        ORDER BY views DESC, likes DESC, dislikes DESC,
                 title, channel_title, category_id, tags, description) = 1
),
delivered AS (
    SELECT * EXCLUDE (week_start, period_start, lag_days, received_at)
    FROM feed WHERE video_id IS NOT NULL AND trending_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY video_id, trending_date ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT *, 'kept' AS outcome FROM archived ANTI JOIN delivered USING (video_id, trending_date)
UNION ALL BY NAME
SELECT *, 'updated' AS outcome FROM delivered SEMI JOIN archived USING (video_id, trending_date)
UNION ALL BY NAME
SELECT *, 'inserted' AS outcome FROM delivered ANTI JOIN archived USING (video_id, trending_date)
