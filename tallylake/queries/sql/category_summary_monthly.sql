-- Figures per month and category. The mean goes half up to millionths and then to cents.
SELECT year, month, category, count(*) AS txn_count, sum(amount)::DECIMAL(22, 2) AS total_amount,
    (((((sum(amount) * 2000000)::HUGEINT + count(*)) // (2 * count(*)) + 5000) // 10000)::BIGINT
        * 0.01)::DECIMAL(13, 2) AS avg_amount,
    max(amount) AS max_amount
FROM fact_transactions
GROUP BY year, month, category
