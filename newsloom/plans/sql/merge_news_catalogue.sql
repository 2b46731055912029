-- The catalogue after the dev split's articles are merged into it.
-- uses: extended_catalogue
SELECT *, CASE
    WHEN news_id NOT IN (SELECT news_id FROM dev_news) THEN 'kept'
    WHEN news_id NOT IN (SELECT news_id FROM news) THEN 'inserted'
    WHEN news_id IN (SELECT news_id FROM (SELECT * FROM news INTERSECT SELECT * FROM dev_news)) THEN 'unchanged'
    ELSE 'updated'
END AS status
FROM extended_catalogue
