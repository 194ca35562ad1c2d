SELECT video_id, row_number() OVER (ORDER BY count(*) DESC, video_id) AS position,
       rank() OVER (ORDER BY count(*) DESC) AS shared_rank, count(*) AS snapshots,
       count(DISTINCT trending_date) AS distinct_days, min(trending_date) AS first_date,
       max(trending_date) AS last_date
FROM snapshots WHERE video_id IS NOT NULL GROUP BY video_id
