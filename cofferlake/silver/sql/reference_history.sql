SELECT ref_table, code, valid_from, valid_to, is_current, batch_id, name, is_active, is_customer_initiated, rate
FROM code_versions
