SELECT trending_date AS written, count(*) AS snapshots, day
FROM trending_snapshots LEFT JOIN calendar ON calendar.written = trending_date
GROUP BY trending_date, day
