-- The ids that are stored in several months.
SELECT txn_id, count(*) AS copies, min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date,
    (sum(amount) - first(amount ORDER BY ingest_date, txn_date))::DECIMAL(22, 2) AS excess_amount,
    count(DISTINCT account_id) = 1 AND count(DISTINCT amount) = 1 AS same_payment
FROM stored_transactions
GROUP BY txn_id
HAVING count(*) > 1
