SELECT trending_date, count(*) AS snapshots, week_start AS start_date, week_start + 6 AS end_date
FROM snapshots WHERE trending_date IS NOT NULL GROUP BY ALL
