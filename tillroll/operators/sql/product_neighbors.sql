-- The recommendation table.
SELECT * FROM neighbors
