-- One vector per relation.
-- uses: vector_lines=relation_lines, vectors
SELECT id AS relation_id, dim, vector FROM vectors
