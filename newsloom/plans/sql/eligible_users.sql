-- The users with history and candidates, numbered among all users by first appearance.
-- uses: requests
SELECT user_id, user_no, first_impression_id,
       len(history)::INTEGER AS history_count, len(candidates)::INTEGER AS candidate_count
FROM (
    SELECT user_id, min(impression_id) AS first_impression_id,
           row_number() OVER (ORDER BY min(impression_id)) AS user_no
    FROM behaviors GROUP BY user_id
) JOIN requests USING (user_id)
WHERE len(history) > 0 AND len(candidates) > 0
