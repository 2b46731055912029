-- The known candidates of every request that has a known history.
-- uses: reads
SELECT * FROM (
    SELECT impression_id, user_id, generate_subscripts(candidates, 1) AS pos,
           unnest(candidates) AS news_id, unnest(labels) AS label
    FROM requests
)
WHERE news_id IN (SELECT news_id FROM catalogue) AND impression_id IN (SELECT impression_id FROM reads)
