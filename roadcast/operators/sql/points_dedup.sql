-- Distinct point rows.
SELECT DISTINCT * FROM points
