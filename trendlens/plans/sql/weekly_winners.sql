SELECT * FROM weekly_totals
QUALIFY row_number() OVER (PARTITION BY start_date ORDER BY total_views DESC, category_id) = 1
