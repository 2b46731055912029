-- One row per valid token of the log.
-- uses: parsed_log
SELECT impression_id, pos::INTEGER AS pos, user_id, left(token, -2) AS news_id, right(token, 1)::INTEGER AS label
FROM (SELECT impression_id, user_id, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS token FROM parsed_log)
