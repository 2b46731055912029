-- The vocabulary vectors in the shape of the hashed ones.
-- uses: vocabulary_tfidf, bucket_counts
SELECT * FROM vocabulary_tfidf, bucket_counts
