SELECT * FROM peaks
