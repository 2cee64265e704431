-- Each references_of file gives a fact's own columns, its instant, and its durable key in each dimension.
SELECT transaction_id, booked_at::DATE AS booking_date, amount_eur, booked_at AS instant,
       account_id AS account, card_id AS card, merchant_code AS merchant, customer_id AS customer
FROM conformed_transactions LEFT JOIN primary_holders USING (account_id)
