-- The knowledge-aware scores, each impression standing as a model of its own.
-- uses: entity_scores
SELECT impression_id AS model, knowledge AS score, label FROM entity_scores
