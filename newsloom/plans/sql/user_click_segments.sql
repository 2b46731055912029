-- Each user's clicks in runs of 4,096.
-- uses: build_interactions
SELECT user_id, (number - 1) // 4096 AS segment, list(news_id ORDER BY number) AS clicked_news
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY impression_id, pos) AS number
    FROM build_interactions WHERE label = 1
)
GROUP BY ALL
