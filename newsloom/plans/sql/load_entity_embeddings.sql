-- One vector per entity.
-- uses: vectors
SELECT id AS entity_id, dim, vector FROM vectors
