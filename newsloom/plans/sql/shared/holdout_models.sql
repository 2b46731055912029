-- The names of the content recommenders and of their blend.
-- uses: content_models, blends
SELECT model FROM content_models UNION ALL SELECT model FROM blends
