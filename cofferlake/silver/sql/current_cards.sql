SELECT * FROM cards
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY updated_at DESC, batch_id) = 1 AND NOT is_deleted
