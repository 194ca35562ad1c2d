SELECT trending_date, count(*) AS snapshots, period_start AS start_date,
       period_start + 30 AS end_date
FROM snapshots WHERE trending_date IS NOT NULL GROUP BY ALL
