-- The sizes of the hash space to build text vectors for.
SELECT 5000 AS buckets
