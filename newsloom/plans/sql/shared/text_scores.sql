-- The cosine of every offer's text vector and its request's profile.
-- uses: bucket_counts, text_profiles, offers
WITH profile_lengths AS (
    SELECT buckets, impression_id, sqrt(sum(weight * weight)) AS profile_length FROM text_profiles GROUP BY ALL
), article_lengths AS (
    SELECT buckets, news_id, sqrt(sum(weight * weight)) AS article_length FROM text_cells GROUP BY ALL
), offered_cells AS MATERIALIZED (
    SELECT buckets, impression_id, pos, term, weight FROM offers JOIN text_cells USING (news_id)
), products AS (
    SELECT buckets, impression_id, pos, sum(offered_cells.weight * text_profiles.weight) AS product
    FROM offered_cells JOIN text_profiles USING (buckets, impression_id, term)
    GROUP BY ALL
)
SELECT buckets::VARCHAR AS model, impression_id, user_id, pos, news_id, label,
       round(coalesce(product / nullif(profile_length * article_length, 0), 0), 9) AS score
FROM (SELECT * FROM offers, bucket_counts)
LEFT JOIN products USING (buckets, impression_id, pos)
LEFT JOIN profile_lengths USING (buckets, impression_id)
LEFT JOIN article_lengths USING (buckets, news_id)
