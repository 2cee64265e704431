SELECT * FROM customers
QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY batch_id) = 1
