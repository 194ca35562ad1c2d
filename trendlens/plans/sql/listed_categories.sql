SELECT categories.category_id AS id, category_name AS title, assignable,
       count(raw.category_id) AS snapshots
FROM categories LEFT JOIN trending_snapshots AS raw ON raw.category_id = categories.category_id
GROUP BY categories.category_id, category_name, assignable
