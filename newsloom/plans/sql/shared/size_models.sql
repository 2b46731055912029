-- The text recommenders, named by the size of their hash space.
-- uses: bucket_counts
SELECT buckets::VARCHAR AS model FROM bucket_counts
