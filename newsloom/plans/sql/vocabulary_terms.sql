-- The 5,000 most frequent terms that at least two articles hold.
-- uses: term_counts
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index, occurrences, df,
       ln((1 + (SELECT count(*) FROM catalogue)) / (1 + df)) + 1 AS idf
FROM (
    SELECT term, sum(tf)::BIGINT AS occurrences, count(*) AS df FROM term_counts
    GROUP BY term HAVING df >= 2 ORDER BY occurrences DESC, term LIMIT 5000
)
