-- Each user's ten best candidates by entity embedding.
-- uses: entity_scores
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY entity DESC, pos)::INTEGER AS rank,
       news_id, entity AS score
FROM entity_scores QUALIFY rank <= 10
