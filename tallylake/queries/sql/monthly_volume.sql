-- Transactions, debits and plain credits per month.
SELECT year, month, count(*) AS txns,
    (sum(amount) FILTER (txn_type = 'DEBIT'))::DECIMAL(22, 2) AS debit_total,
    (sum(amount) FILTER (txn_type = 'CREDIT'))::DECIMAL(22, 2) AS credit_total
FROM fact_transactions
GROUP BY year, month
ORDER BY year, month
