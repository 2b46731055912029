-- The metrics of every outside list.
-- uses: lists=ranker_lists, list_metrics
SELECT user_id, model AS ranker, COLUMNS('ndcg|mrr|precision|recall') FROM list_metrics
