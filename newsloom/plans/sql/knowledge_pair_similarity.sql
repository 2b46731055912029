-- The knowledge-aware similarity of articles read one after the other.
-- uses: requests, entity_cosines
SELECT news_id AS news_id_a, similar_id AS news_id_b, count(*) AS times_read, coalesce(max(knowledge), 0) AS score
FROM (SELECT unnest(history) AS news_id, unnest(history[2:]) AS similar_id FROM requests)
LEFT JOIN entity_cosines USING (news_id, similar_id)
WHERE similar_id IS NOT NULL
GROUP BY ALL
