-- The article pairs with an entity similarity of at least 0.9.
-- uses: entity_cosines
SELECT news_id AS news_id_a, similar_id AS news_id_b, score FROM entity_cosines
WHERE news_id < similar_id AND score >= 0.9
