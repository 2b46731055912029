-- The score of every distinct offer under every blend.
-- uses: blends, components
SELECT model, components.*, round(w_tfidf * tfidf + w_entity * entity + w_knowledge * knowledge, 9) AS score
FROM components, blends
