-- Unit-length TF-IDF vectors over the vocabulary.
-- uses: vocabulary_terms
SELECT news_id, term, tf, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY news_id)) AS weight
FROM term_counts JOIN vocabulary_terms USING (term)
