-- The hashed text vectors.
-- uses: token_counts
SELECT *, CASE WHEN df < 2 THEN 0 ELSE tf * ln(((SELECT count(*) FROM catalogue) + 1) / (df + 1)) END AS weight
FROM (SELECT *, count(*) OVER (PARTITION BY buckets, term) AS df FROM token_counts)
