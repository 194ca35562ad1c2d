SELECT * EXCLUDE (week_start, period_start) FROM snapshots WHERE views > 100000
