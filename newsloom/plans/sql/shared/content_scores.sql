-- The scores of the three content recommenders.
-- uses: text_scores, entity_scores
SELECT 'TF-IDF' AS model, impression_id, user_id, pos, news_id, label, score FROM text_scores
UNION ALL
SELECT 'Entity', impression_id, user_id, pos, news_id, label, entity FROM entity_scores
UNION ALL
SELECT 'Knowledge-Aware', impression_id, user_id, pos, news_id, label, knowledge FROM entity_scores
