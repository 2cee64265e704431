SELECT * FROM cards
QUALIFY row_number() OVER (PARTITION BY card_id, updated_at ORDER BY batch_id) = 1
