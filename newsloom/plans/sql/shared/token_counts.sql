-- The number of each article's tokens in each bucket.
-- uses: bucket_counts, token_hashes
SELECT buckets, news_id, ((hash % buckets + buckets) % buckets)::INTEGER AS term, count(*)::INTEGER AS tf
FROM (SELECT news_id, unnest(tokens) AS token FROM article_tokens) JOIN token_hashes USING (token), bucket_counts
GROUP BY ALL
