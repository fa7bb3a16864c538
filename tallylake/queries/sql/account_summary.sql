-- Lifetime cash flow per account.
SELECT account_id, customer_id, account_type, account_status, count(*) AS txn_count,
    sum(debit)::DECIMAL(22, 2) AS total_debit, sum(credit)::DECIMAL(22, 2) AS total_credit,
    min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date
FROM fact_flows
GROUP BY account_id, customer_id, account_type, account_status
