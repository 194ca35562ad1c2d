WITH latest AS (
    SELECT *, CAST(likes AS DOUBLE) + dislikes AS n, likes / n AS p, CAST(1.96 AS DOUBLE) AS z
    FROM dated WHERE views > 100000 AND likes > 0 AND dislikes >= 0
    QUALIFY row_number() OVER (
        PARTITION BY video_id
        ORDER BY trending_date DESC, views DESC, likes DESC, dislikes DESC, category_id) = 1
),
rated AS (
    SELECT *, (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)))
              / (1 + z * z / n) AS approval
    FROM latest
)
SELECT category_id, category_name,
       row_number() OVER (PARTITION BY category_id ORDER BY approval DESC, video_id) AS position,
       video_id, likes, dislikes, approval
FROM rated JOIN categories USING (category_id)
QUALIFY position <= 10
