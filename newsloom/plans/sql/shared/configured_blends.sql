-- The weight settings that can be scaled to a sum of 1.
SELECT config_name AS model, tfidf / total AS w_tfidf, entity / total AS w_entity, knowledge / total AS w_knowledge
FROM (SELECT *, tfidf + entity + als + knowledge AS total FROM weight_configs)
WHERE total > 0 AND isfinite(total)
