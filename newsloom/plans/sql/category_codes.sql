-- Categories and subcategories numbered in sorted order.
-- uses: catalogue
SELECT *, (dense_rank() OVER (ORDER BY category) - 1)::INTEGER AS category_code,
       (dense_rank() OVER (ORDER BY subcategory) - 1)::INTEGER AS subcategory_code
FROM (
    SELECT news_id, coalesce(category, 'unknown') AS category, coalesce(subcategory, 'unknown') AS subcategory
    FROM catalogue
)
