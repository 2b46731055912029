-- The first five articles of every history, with their text.
-- uses: requests, cards
SELECT user_id, pos::INTEGER AS pos, news_id, history_count, title IS NOT NULL AS found, category, subcategory,
       coalesce(title, 'News ' || news_id || ' not found') AS title, snippet
FROM (
    SELECT user_id, generate_subscripts(history, 1) AS pos, unnest(history) AS news_id,
           len(history)::INTEGER AS history_count
    FROM requests
) LEFT JOIN cards USING (news_id)
WHERE pos <= 5
