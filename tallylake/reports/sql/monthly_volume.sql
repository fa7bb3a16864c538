-- How do transaction counts and money out and in develop month by month?
SELECT year, month, count(*) AS txns,
    sum(amount) FILTER (WHERE txn_type = 'DEBIT') AS debit_total,
    sum(amount) FILTER (WHERE txn_type = 'CREDIT') AS credit_total
FROM fact_transactions
GROUP BY ALL
ORDER BY year, month
