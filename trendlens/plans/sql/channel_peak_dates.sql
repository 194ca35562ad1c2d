SELECT channel_title, min(trending_date) AS start_date, max(trending_date) AS end_date
FROM peaks GROUP BY ALL
