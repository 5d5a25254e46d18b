SELECT * FROM wd
