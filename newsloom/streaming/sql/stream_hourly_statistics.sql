-- Traffic and clicks per hour of display time.
-- uses: log_requests
SELECT date_trunc('hour', shown_at) AS hour_start, count(*) AS impression_count, count(DISTINCT user_id) AS users,
       sum(len(tokens))::BIGINT AS shown,
       sum(len(list_filter(tokens, lambda token: token LIKE '%1')))::BIGINT AS clicked,
       clicked / nullif(shown, 0) AS positive_ratio
FROM (SELECT *, try_strptime(log_time, '%m/%d/%Y %I:%M:%S %p') AS shown_at FROM log_requests)
WHERE year(shown_at) > 0 AND regexp_full_match(log_time, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AP]M')
GROUP BY hour_start
