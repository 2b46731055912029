-- The training catalogue with the dev split's articles laid over it.
SELECT * FROM dev_news
UNION
SELECT * FROM news WHERE news_id NOT IN (SELECT news_id FROM dev_news)
