-- The length of the embedding of every article's entities.
-- uses: edges, vectors
SELECT news_id, entity_id, sqrt(list_dot_product(vector, vector)) AS importance
FROM edges JOIN vectors ON id = entity_id
