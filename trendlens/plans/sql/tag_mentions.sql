SELECT * FROM tag_mentions
