WITH ibans(measure, iban) AS (
    SELECT 'payment_iban_checksum', counterparty_iban FROM current_payments
    UNION ALL SELECT 'account_iban_checksum', iban FROM current_accounts
), judged(measure, offends) AS (
    SELECT measure, CASE WHEN NOT regexp_full_match(iban, '[A-Z]{2}[A-Z0-9]{13,32}') THEN true ELSE list_reduce(
               [strpos('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', c) - 1 FOR c IN string_split(iban[5:] || iban[:4], '')],
               lambda rest, n: (rest::VARCHAR || n::VARCHAR)::BIGINT % 97) <> 1 END
    FROM ibans WHERE iban IS NOT NULL
    UNION ALL
    SELECT unnest(['missing_email', 'lapsed_kyc']),
           unnest([email IS NULL, coalesce(kyc_status_code IN ('pending', 'expired'), false)])
    FROM current_customers JOIN active_customer_months USING (customer_id) WHERE "month" = DATE '2026-08-01'
)
SELECT measure, count(offends) AS population, count(*) FILTER (offends) AS offending, avg(offends::INT) AS "share"
FROM unnest(['payment_iban_checksum', 'account_iban_checksum', 'missing_email', 'lapsed_kyc']) measures(measure)
LEFT JOIN judged USING (measure) GROUP BY ALL
