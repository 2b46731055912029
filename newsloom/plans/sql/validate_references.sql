-- How many tokens, ids and entities lead nowhere.
-- uses: build_interactions, knowledge_graph_edges
SELECT 'impression_token' AS check_name, coalesce(sum(len(pieces)), 0)::BIGINT AS checked,
       coalesce(sum(len(pieces) - len(tokens)), 0)::BIGINT AS failed
FROM parsed_log
UNION ALL
SELECT 'candidate_in_news', count(*), count(*) FILTER (news_id NOT IN (SELECT news_id FROM news))
FROM build_interactions
UNION ALL
SELECT 'history_in_news', count(*), count(*) FILTER (id NOT IN (SELECT news_id FROM news))
FROM (SELECT unnest(history) AS id FROM parsed_log)
UNION ALL
SELECT 'entity_has_vector', count(DISTINCT entity_id), count(DISTINCT entity_id) FILTER (NOT has_vector)
FROM knowledge_graph_edges
UNION ALL
SELECT 'article_has_vector', count(*),
       count(*) FILTER (news_id NOT IN (SELECT news_id FROM knowledge_graph_edges WHERE has_vector))
FROM catalogue
