-- Users and articles numbered by how many interactions they have.
-- uses: build_interactions
SELECT kind, raw_id, row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, raw_id) - 1 AS idx,
       count(*) AS interactions
FROM (SELECT unnest(['user', 'news']) AS kind, unnest([user_id, news_id]) AS raw_id FROM build_interactions)
GROUP BY kind, raw_id
