-- The blended top ten of every dev impression.
-- uses: log=dev_log, catalogue=extended_catalogue, requests=log_requests, scores=blend_scores, top_ten
SELECT impression_id, rank, user_id, news_id, score FROM top_ten
