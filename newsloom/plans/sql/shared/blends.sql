-- The default weights of the content blend.
SELECT 'Content-Blend' AS model, 0.25::DOUBLE AS w_tfidf, 0.25::DOUBLE AS w_entity, 0.2::DOUBLE AS w_knowledge
