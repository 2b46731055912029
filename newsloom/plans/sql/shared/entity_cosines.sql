-- The entity and the knowledge-aware similarity of every two articles, equal ones included.
-- uses: entity_features
WITH measured AS (
    SELECT a.news_id, b.news_id AS similar_id,
           coalesce(list_dot_product(a.vector, b.vector) / nullif(a.size * b.size, 0), 0) AS cosine,
           len(a.entities) AS own, len(b.entities) AS other, len(list_intersect(a.entities, b.entities)) AS shared
    FROM entity_features a, entity_features b
)
SELECT news_id, similar_id, shared::INTEGER AS shared, round(cosine, 9) AS score,
       round(if(own * other > 0, 0.7 * cosine + 0.3 * (shared / (own + other - shared)), cosine), 9) AS knowledge
FROM measured
