-- The entity set and vector of every delivered article's newest line.
-- uses: catalogue=ingest_news_catalogue, entity_features
SELECT news_id, line_no, entities, list_transform(vector, lambda x: round(x, 12)) AS vector
FROM catalogue JOIN entity_features USING (news_id)
