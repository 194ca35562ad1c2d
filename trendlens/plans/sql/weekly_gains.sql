SELECT * FROM weekly_gains
