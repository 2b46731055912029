-- The log that requests are read from.
SELECT * FROM behaviors
