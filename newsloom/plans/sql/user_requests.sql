-- Each user's current history, candidates and labels.
-- uses: requests
SELECT user_id, impression_id, history, candidates, labels FROM requests
