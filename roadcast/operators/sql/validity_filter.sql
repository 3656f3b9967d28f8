-- Point rows whose time validity is exactly present or future.
SELECT * FROM points WHERE time_validity IN ('present', 'future')
