-- Each user's latest lists and activity totals.
-- uses: log_requests
SELECT user_id, max(impression_id) AS last_impression_id, arg_max(history, impression_id) AS history,
       arg_max(candidates, impression_id) AS candidates, count(*) AS impression_count,
       sum(len(tokens))::BIGINT AS shown,
       sum(len(list_filter(tokens, lambda token: token LIKE '%1')))::BIGINT AS clicked
FROM log_requests GROUP BY user_id
