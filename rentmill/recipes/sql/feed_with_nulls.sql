SELECT record_id,
    CASE WHEN NOT list_contains(tokens, COLUMNS(* EXCLUDE (record_id, tokens)))
        THEN COLUMNS(* EXCLUDE (record_id, tokens)) END
FROM (SELECT *, (SELECT list(token) FROM ${null_token_list}) AS tokens FROM ${feed_fields})
