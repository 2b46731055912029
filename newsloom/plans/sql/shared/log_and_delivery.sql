-- The stored log, without line numbers, and the accepted lines of the delivery.
-- uses: ingest_impression_log
SELECT NULL AS line_no, impression_id, user_id, history, impressions FROM behaviors
UNION ALL
SELECT line_no, impression_id, user_id, array_to_string(history_list, ' '), array_to_string(impressions_list, ' ')
FROM ingest_impression_log
