-- The catalogue that features are built from.
SELECT DISTINCT * FROM news
