SELECT * FROM similar_customers WHERE similarity >= 0.7
