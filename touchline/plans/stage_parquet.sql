SELECT * FROM plays
