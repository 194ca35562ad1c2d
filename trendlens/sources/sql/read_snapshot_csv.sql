SELECT * EXCLUDE (market, uploaded, replies, picture_url) FROM export_records
