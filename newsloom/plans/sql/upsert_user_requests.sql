-- The stored requests after a delivery. At an equal impression id the stored row stays.
-- uses: log=log_and_delivery, log_requests
SELECT user_id, impression_id, history, candidates, labels, CASE
    WHEN line_no IS NULL THEN 'kept'
    WHEN user_id IN (SELECT user_id FROM behaviors) THEN 'updated'
    ELSE 'inserted'
END AS status
FROM log_requests
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY impression_id DESC, line_no DESC NULLS FIRST) = 1
