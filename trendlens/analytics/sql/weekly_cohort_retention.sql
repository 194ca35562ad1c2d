WITH active AS (
    SELECT DISTINCT video_id, week_start,
           min(week_start) OVER (PARTITION BY video_id) AS cohort_week
    FROM dated
),
weeks AS (
    SELECT cohort_week, unnest(range((last_week - cohort_week) // 7 + 1)) AS weeks_later,
           cohort_videos
    FROM (
        SELECT cohort_week, count(DISTINCT video_id) AS cohort_videos,
               (SELECT max(week_start) FROM dated) AS last_week
        FROM active GROUP BY cohort_week
    )
)
SELECT weeks.*, count(video_id) AS active_videos, count(video_id) / cohort_videos AS retention
FROM weeks LEFT JOIN active
  ON weeks.cohort_week = active.cohort_week AND week_start - active.cohort_week = 7 * weeks_later
GROUP BY weeks.cohort_week, weeks_later, cohort_videos
