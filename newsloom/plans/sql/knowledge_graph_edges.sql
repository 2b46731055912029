-- The article-entity graph.
-- uses: edges, vectors
SELECT *, entity_id IN (SELECT id FROM vectors) AS has_vector FROM edges
