SELECT * EXCLUDE (entries), generate_subscripts(entries, 1)::INT AS entry_no, unnest(entries, recursive := true)
FROM current_gl_transactions
