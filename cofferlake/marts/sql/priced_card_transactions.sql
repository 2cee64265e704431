SELECT t.account_id, date_trunc('month', booked_at)::DATE AS "month", mcc.category, m.country_code,
       -amount_eur::DECIMAL(38, 4) * r.rate AS interchange
FROM conformed_transactions t
LEFT JOIN last_card_products p USING (card_id)
LEFT JOIN code_versions m ON m.ref_table = 'merchants' AND m.code = merchant_code AND m.valid_from <= booked_at
    AND booked_at < m.valid_to
LEFT JOIN current_codes mcc ON mcc.ref_table = 'mcc_codes' AND mcc.code = m.mcc_code
LEFT JOIN current_codes c ON c.ref_table = 'countries' AND c.code = m.country_code
LEFT JOIN current_codes r ON r.ref_table = 'interchange_rates' AND r.product_class_code = p.product_class_code
    AND r.region_code = c.region_code AND r.band_code = mcc.band_code
    AND booked_at::DATE BETWEEN r.valid_from_date AND coalesce(r.valid_to_date, DATE '9999-12-31')
WHERE transaction_status_code = 'settled' AND t.card_id IS NOT NULL AND merchant_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY r.valid_from_date DESC, r.code) = 1
