-- Each spending day of a customer with the debits of the thirty days that end on it.
WITH days AS (
    SELECT customer_id, txn_date, sum(amount) AS spend, count(*) AS txns
    FROM fact_debits
    GROUP BY customer_id, txn_date
)
SELECT d.customer_id, d.txn_date, d.spend::DECIMAL(22, 2) AS day_spend,
    sum(e.spend)::DECIMAL(22, 2) AS spend_30d, sum(e.txns)::BIGINT AS txns_30d
FROM days d
JOIN days e ON e.customer_id = d.customer_id AND e.txn_date BETWEEN d.txn_date - 29 AND d.txn_date
GROUP BY d.customer_id, d.txn_date, d.spend
