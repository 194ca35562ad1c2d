SELECT * EXCLUDE (week_start, period_start) FROM snapshots
