-- The known articles in every request's history.
-- uses: requests, catalogue
SELECT * FROM (SELECT impression_id, user_id, unnest(history) AS news_id FROM requests)
WHERE news_id IN (SELECT news_id FROM catalogue)
