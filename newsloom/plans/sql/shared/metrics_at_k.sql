-- The metrics of each of "lists", which the statement has to name, at every cutoff up to 20.
WITH hits AS (
    SELECT *, list_filter(range(1, len(ids) + 1), lambda place: list_contains(clicks, ids[place])) AS places
    FROM lists
), cut AS (
    SELECT *, list_filter(places, lambda place: place <= k) AS early FROM hits, range(1, 21) cutoffs(k)
)
SELECT model, impression_id, user_id, k, len(ids) > 0 AS served, coalesce(1 / places[1], 0) AS mrr,
       len(early) / k AS precision_k, coalesce(len(early) / nullif(len(clicks), 0), 0) AS recall_k,
       coalesce(list_sum(list_transform(early, lambda place: 1 / log2(place + 1)))
           / list_sum(list_transform(range(least(k, len(places))), lambda i: 1 / log2(i + 2))), 0) AS ndcg_k
FROM cut
