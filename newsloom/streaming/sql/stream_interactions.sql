-- The interactions of every distinct impression.
-- uses: build_interactions
SELECT DISTINCT * FROM build_interactions
