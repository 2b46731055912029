-- The size of the data and its share of clicks.
-- uses: build_interactions
SELECT (SELECT count(*) FROM behaviors) AS log_rows, (SELECT count(*) FROM news) AS news_rows,
       count(*) AS interactions, count(DISTINCT user_id) AS users, count(DISTINCT news_id) AS articles,
       count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives, avg(label) AS positive_ratio
FROM build_interactions
