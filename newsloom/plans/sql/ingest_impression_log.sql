-- The well-formed lines of a delivered log, with their lists split.
SELECT line_no, fields[1]::BIGINT AS impression_id, fields[2] AS user_id, nullif(fields[3], '') AS log_time,
       nullif(regexp_extract_all(fields[4], '[^ ]+'), []) AS history_list,
       nullif(regexp_extract_all(fields[5], '[^ ]+'), []) AS impressions_list
FROM (SELECT line_no, string_split(line, chr(9)) AS fields FROM behavior_lines)
WHERE len(fields) = 5 AND regexp_full_match(fields[1], '[0-9]{1,18}') AND fields[2] <> ''
