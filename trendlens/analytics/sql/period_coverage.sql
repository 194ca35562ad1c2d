SELECT row_number() OVER (ORDER BY period_start) AS position, period_start AS start_date,
       period_start + 30 AS end_date, count(DISTINCT trending_date) AS days_with_data,
       count(*) AS snapshots
FROM snapshots WHERE trending_date IS NOT NULL GROUP BY period_start
