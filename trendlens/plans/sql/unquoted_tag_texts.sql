SELECT DISTINCT tags, replace(tags, '"', '') AS unquoted FROM trending_snapshots
