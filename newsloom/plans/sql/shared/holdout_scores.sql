-- The scores of the content recommenders and of their blend.
-- uses: content_scores, blend_scores
SELECT * FROM content_scores UNION ALL BY NAME SELECT * FROM blend_scores
