-- Every log row with its history ids and valid tokens.
-- uses: log
SELECT * EXCLUDE (history, impressions),
       list_filter(string_split(coalesce(history, ''), ' '), lambda piece: piece <> '') AS history,
       list_filter(string_split(coalesce(impressions, ''), ' '), lambda piece: piece <> '') AS pieces,
       list_filter(pieces, lambda piece: length(piece) > 2 AND right(piece, 2) IN ('-0', '-1')) AS tokens
FROM log
