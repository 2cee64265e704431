SELECT * FROM current_transactions
WHERE abs(transaction_amount) NOT IN (4.99, 7.99, 9.99, 11.99, 12.99, 14.99, 17.99, 19.99, 24.99, 29.99, 34.99, 39.99,
    49.99,
                                      59.99, 79.99, 99, 120, 250, 450)
