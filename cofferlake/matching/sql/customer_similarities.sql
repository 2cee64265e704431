WITH grams AS (SELECT customer_id, size, gram FROM current_customers JOIN name_trigrams ON name = full_name)
SELECT a.customer_id, b.customer_id AS duplicate_id, count(*) / (min(a.size) + min(b.size) - count(*)) AS similarity
FROM grams a JOIN grams b ON a.gram = b.gram AND a.customer_id < b.customer_id GROUP BY ALL
