WITH RECURSIVE links(a, b) AS (
    SELECT unnest([customer_id, duplicate_id]), unnest([duplicate_id, customer_id])
    FROM similar_customers WHERE same_birth_date AND same_country
), reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM current_customers
    UNION SELECT customer_id, b FROM reach JOIN links ON a = other
)
SELECT customer_id, min(other) AS canonical_id, count(*) AS records FROM reach GROUP BY ALL
