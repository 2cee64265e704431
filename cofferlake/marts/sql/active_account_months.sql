SELECT account_id, m AS "month", country_code, account_type_code
FROM (SELECT account_id, date_trunc('month', booked_at)::DATE AS m FROM conformed_transactions WHERE is_posted
    AND is_customer_initiated
      UNION SELECT account_id, date_trunc('month', booked_at)::DATE FROM conformed_payments WHERE is_posted
          AND is_customer_initiated)
JOIN current_accounts USING (account_id)
WHERE m < DATE '2026-09-01' AND opened_date <= last_day(m) AND coalesce(closed_date >= m, true)
