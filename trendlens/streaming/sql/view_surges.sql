WITH readings AS (SELECT DISTINCT delivery_id, video_id, trending_date, views FROM feed)
SELECT later.delivery_id, earlier.delivery_id AS previous_delivery_id, later.video_id,
       later.trending_date, later.views, earlier.views AS previous_views
FROM readings AS later JOIN readings AS earlier
  ON later.video_id = earlier.video_id AND later.trending_date = earlier.trending_date + 1
WHERE earlier.views > 0 AND later.views > 100000
  AND 2 * CAST(later.views AS HUGEINT) >= 3 * CAST(earlier.views AS HUGEINT)
