SELECT * FROM landed_trailers SEMI JOIN winning_revisions USING (settlement_date, file_sequence, revision)
