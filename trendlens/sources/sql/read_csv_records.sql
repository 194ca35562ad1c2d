SELECT * EXCLUDE (market) FROM export_records
