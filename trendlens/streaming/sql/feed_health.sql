WITH windowed AS (
    SELECT *, (epoch_us(received_at) // 21600000000 - unnest(range(4))) * 21600 AS start_second
    FROM feed
)
SELECT to_timestamp(start_second) AS window_start, to_timestamp(start_second + 86400) AS window_end,
       count(*) AS rows_received, count(DISTINCT delivery_id) AS deliveries,
       rows_received - deliveries AS resent_rows,
       count(DISTINCT delivery_id)
           FILTER (video_id IS NULL OR trending_date IS NULL OR views IS NULL)
           AS invalid_deliveries,
       max(lag_days) AS max_lag_days
FROM windowed GROUP BY start_second
