-- Each account's totals over the corrected transactions, less those over the stored ones.
WITH corrected AS (
    SELECT account_id, count(*) AS txn_count,
        sum(amount) FILTER (txn_type = 'DEBIT') AS total_debit,
        sum(amount) FILTER (txn_type <> 'DEBIT') AS total_credit,
        min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date
    FROM upsert_transaction_corrections
    JOIN stored_accounts USING (account_id) JOIN stored_customers USING (customer_id)
    GROUP BY account_id
)
SELECT account_id, coalesce(c.txn_count, 0) AS txn_count,
    coalesce(c.total_debit, 0)::DECIMAL(22, 2) AS total_debit,
    coalesce(c.total_credit, 0)::DECIMAL(22, 2) AS total_credit, c.first_txn_date, c.last_txn_date,
    coalesce(c.txn_count, 0) - coalesce(s.txn_count, 0) AS count_change,
    (coalesce(c.total_debit, 0) - coalesce(s.total_debit, 0))::DECIMAL(23, 2) AS debit_change,
    (coalesce(c.total_credit, 0) - coalesce(s.total_credit, 0))::DECIMAL(23, 2) AS credit_change
FROM corrected c FULL JOIN account_summary s USING (account_id)
