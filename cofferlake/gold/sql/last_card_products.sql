SELECT card_id, network, product_class_code
FROM (SELECT card_id, arg_max(card_product_code, updated_at) AS code FROM observed_cards WHERE NOT is_deleted
    GROUP BY ALL)
JOIN current_codes USING (code) WHERE ref_table = 'card_products'
