SELECT DISTINCT tags, string_split(replace(tags, '"', ''), '|') AS pieces FROM trending_snapshots
