-- The usable scores of outside lists between 0 and 1.
SELECT user_id, ranker, entry.news_id, coalesce(
    (entry.score - min(entry.score) OVER list) / nullif(max(entry.score) OVER list - min(entry.score) OVER list, 0), 1
) AS normalized
FROM (SELECT user_id, ranker, generate_subscripts(entries, 1) AS pos, unnest(entries) AS entry FROM ranked_lists)
WHERE entry.news_id IS NOT NULL AND isfinite(entry.score)
WINDOW list AS (PARTITION BY user_id, ranker)
QUALIFY row_number() OVER (PARTITION BY user_id, ranker, entry.news_id ORDER BY pos DESC) = 1
