SELECT channel_title, CAST(sum(views) AS BIGINT) AS total_views FROM peaks GROUP BY ALL
