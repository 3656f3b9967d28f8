-- Point rows whose category is one the poller requests (0-11 and 14).
SELECT * FROM points WHERE icon_category IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 14)
