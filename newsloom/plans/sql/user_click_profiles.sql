-- All clicks of the users who clicked a known article.
-- uses: build_interactions
SELECT user_id, list(news_id ORDER BY impression_id, pos) AS clicked_news, count(*) AS num_clicks
FROM build_interactions WHERE label = 1
GROUP BY user_id HAVING bool_or(news_id IN (SELECT news_id FROM news))
