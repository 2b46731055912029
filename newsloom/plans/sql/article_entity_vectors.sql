-- Every article's mean entity embedding.
-- uses: entity_features
SELECT news_id, len(entities)::INTEGER AS entity_count, known_count,
       list_transform(vector, lambda x: round(x, 12)) AS vector
FROM entity_features
