-- The versions of the gold dimensions. Their surrogate keys are Spark's hashes, which SQL can't restate.
SELECT 'customer' AS dimension, customer_id::VARCHAR AS durable_key, valid_from, valid_to, is_current
       FROM customer_history
UNION ALL SELECT 'account', account_id::VARCHAR, valid_from, valid_to, is_current FROM account_history
UNION ALL SELECT 'card', card_id::VARCHAR, valid_from, valid_to, is_current FROM merge_card_history
UNION ALL SELECT dimension, code, valid_from, valid_to, is_current FROM code_versions
JOIN (VALUES ('merchant', 'merchants'), ('loan_product', 'loan_products'), ('currency', 'currencies'),
             ('detection_rule', 'fraud_rules')) lists(dimension, ref_table) USING (ref_table)
