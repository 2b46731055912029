-- Every article's ten best others among those that share an entity.
-- uses: entity_cosines
SELECT news_id, row_number() OVER (PARTITION BY news_id ORDER BY knowledge DESC, similar_id)::INTEGER AS rank,
       similar_id, knowledge AS score, shared
FROM entity_cosines WHERE news_id <> similar_id AND shared > 0 QUALIFY rank <= 10
