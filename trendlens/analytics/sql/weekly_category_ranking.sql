WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY start_date ORDER BY total_views DESC, category_id)
               AS position,
           total_views / nullif(sum(total_views) OVER (PARTITION BY start_date), 0) AS share
    FROM weekly_totals
)
SELECT this.start_date, this.category_id, category_name, this.number_of_videos, this.total_views,
       this.position, this.share, previous.position AS previous_position
FROM ranked AS this
LEFT JOIN categories USING (category_id)
LEFT JOIN ranked AS previous
       ON this.start_date = previous.start_date + 7
      AND this.category_id IS NOT DISTINCT FROM previous.category_id
