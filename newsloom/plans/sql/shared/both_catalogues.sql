-- The articles of both catalogues side by side, told apart by a prefix.
SELECT DISTINCT 'old:' || news_id AS news_id, title, abstract FROM news
UNION ALL
SELECT DISTINCT 'new:' || news_id, title, abstract FROM dev_news
