-- The mean entity vector and the entities of every history.
-- uses: entity_features, reads
WITH cells AS (
    SELECT impression_id, user_id, generate_subscripts(vector, 1) AS i, unnest(vector) AS x
    FROM reads JOIN entity_features USING (news_id)
), means AS (
    SELECT impression_id, list(x ORDER BY i) AS mean
    FROM (SELECT impression_id, i, avg(x) AS x FROM cells GROUP BY ALL) GROUP BY ALL
), sets AS (
    SELECT impression_id, user_id, count(*)::INTEGER AS history_count,
           list_sort(list_distinct(flatten(list(entities)))) AS entities
    FROM reads JOIN entity_features USING (news_id) GROUP BY ALL
)
SELECT sets.*, coalesce(mean, []) AS vector, sqrt(list_dot_product(vector, vector)) AS size
FROM sets LEFT JOIN means USING (impression_id)
