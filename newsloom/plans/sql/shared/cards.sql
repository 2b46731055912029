-- The text shown for every article.
-- uses: catalogue
SELECT news_id, coalesce(category, 'N/A') AS category, coalesce(subcategory, 'N/A') AS subcategory,
       coalesce(title, 'N/A') AS title, left(coalesce(abstract, 'N/A'), 200) || '...' AS snippet
FROM catalogue
