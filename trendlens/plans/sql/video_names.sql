SELECT DISTINCT video_id, title AS video_title, channel_title AS channel_name FROM snapshots
