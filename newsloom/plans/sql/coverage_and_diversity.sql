-- The share of the catalogue that each ranker reaches, and the variety within its lists.
SELECT ranker, count(*) FILTER (len(ids) > 0) AS lists, len(list_distinct(flatten(list(ids)))) AS recommended,
       recommended / nullif((SELECT count(DISTINCT news_id) FROM news), 0) AS coverage,
       coalesce(avg(len(list_distinct(ids)) / nullif(len(ids), 0)), 0) AS diversity
FROM (
    SELECT ranker, [entry.news_id FOR entry IN coalesce(entries, []) IF entry.news_id IS NOT NULL] AS ids
    FROM ranked_lists
)
GROUP BY ranker
