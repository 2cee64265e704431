WITH amounts AS (
    SELECT regexp_extract(transaction_amount::VARCHAR, '[1-9]') AS first_digit FROM freely_priced_transactions
    WHERE transaction_type_code = 'card_purchase' AND transaction_amount <> 0
), digits AS (
    SELECT d::INT AS digit, count(first_digit) AS transactions, (SELECT nullif(count(*), 0) FROM amounts) AS n,
           log10(1 + 1 / d) AS expected_share
    FROM range(1, 10) r(d) LEFT JOIN amounts ON first_digit = d::VARCHAR GROUP BY d
)
SELECT *, mean_abs_deviation <= 0.006 AS conforms
FROM (SELECT digit, transactions, coalesce(transactions / n, 0) AS observed_share, expected_share,
             avg(abs(observed_share - expected_share)) OVER () AS mean_abs_deviation,
             sum(pow(transactions - n * expected_share, 2) / (n * expected_share)) OVER () AS chi_square FROM digits)
