-- The log of the dev split.
SELECT * FROM dev_behaviors
