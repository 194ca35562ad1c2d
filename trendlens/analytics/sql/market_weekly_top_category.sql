WITH gains AS (
    SELECT market, video_id, category_id, week_start, max(views) - min(views) AS gain
    FROM exports WHERE video_id IS NOT NULL AND trending_date IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 2
),
names AS (
    SELECT market, item ->> '$.id' AS category_id, item ->> '$.snippet.title' AS category_name
    FROM (
        SELECT market,
               unnest(json_extract(if(json_valid(content), content, '{}'), '$.items[*]')) AS item
        FROM category_files
    )
)
SELECT market, week_start AS start_date, category_id, category_name, count(*) AS number_of_videos,
       CAST(sum(gain) AS BIGINT) AS total_views
FROM gains LEFT JOIN names USING (market, category_id)
GROUP BY market, week_start, category_id, category_name
QUALIFY row_number() OVER (
    PARTITION BY market, week_start ORDER BY total_views DESC, category_id) = 1
