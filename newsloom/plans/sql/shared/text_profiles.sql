-- The mean text vector of every history.
-- uses: text_cells, reads
SELECT buckets, impression_id, user_id, term, sum(weight) / any_value(size) AS weight
FROM (SELECT *, count(*) OVER (PARTITION BY impression_id) AS size FROM reads) JOIN text_cells USING (news_id)
GROUP BY ALL
