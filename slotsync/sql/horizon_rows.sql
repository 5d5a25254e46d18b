SELECT * FROM horizon
