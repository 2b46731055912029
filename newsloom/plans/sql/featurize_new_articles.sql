-- The dev split's articles, weighted by the document counts of the training catalogue.
-- uses: catalogue=both_catalogues, token_counts
SELECT news_id[5:] AS news_id, term AS bucket, tf,
       CASE WHEN df >= 2 THEN tf * ln(((SELECT count(DISTINCT news_id) FROM news) + 1) / (df + 1)) ELSE 0 END AS weight
FROM token_counts
LEFT JOIN (SELECT term, count(*) AS df FROM token_counts WHERE news_id LIKE 'old:%' GROUP BY ALL) USING (term)
WHERE news_id LIKE 'new:%'
