-- Every article's entity set and mean embedding.
-- uses: edges, vectors
WITH cells AS (
    SELECT news_id, generate_subscripts(vector, 1) AS i, unnest(vector) AS x FROM edges JOIN vectors ON id = entity_id
), means AS (
    SELECT news_id, any_value(known) AS known, list(x ORDER BY i) AS mean
    FROM (SELECT news_id, i, count(*) AS known, avg(x) AS x FROM cells GROUP BY ALL) GROUP BY ALL
), sets AS (
    SELECT news_id, list(entity_id ORDER BY entity_id) AS named FROM edges GROUP BY ALL
), zero AS (
    SELECT list_transform(range(coalesce(max(dim), 0)), lambda i: 0::DOUBLE) AS zeros FROM vectors
)
SELECT news_id, coalesce(named, []) AS entities, coalesce(known, 0)::INTEGER AS known_count,
       coalesce(mean, zeros) AS vector, sqrt(list_dot_product(vector, vector)) AS size
FROM catalogue LEFT JOIN sets USING (news_id) LEFT JOIN means USING (news_id), zero
