-- Each user's latest request.
-- uses: log_requests
SELECT * FROM log_requests QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY impression_id DESC) = 1
