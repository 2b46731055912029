-- Each user's ten best candidates by the knowledge-aware score.
-- uses: entity_scores
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY knowledge DESC, pos)::INTEGER AS rank,
       news_id, knowledge AS score
FROM entity_scores QUALIFY rank <= 10
