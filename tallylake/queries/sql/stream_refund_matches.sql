-- On-time credits with the equal on-time debits of up to thirty days before.
WITH on_time AS (
    SELECT * FROM stored_transactions WHERE ingest_date::DATE - txn_date BETWEEN 0 AND 35
)
SELECT c.txn_id AS credit_txn_id, c.txn_date AS credit_date, d.txn_id AS debit_txn_id,
    d.txn_date AS debit_date, account_id, merchant, amount
FROM on_time c JOIN on_time d USING (account_id, merchant, amount)
WHERE c.txn_type = 'CREDIT' AND d.txn_type = 'DEBIT' AND c.txn_date - d.txn_date BETWEEN 0 AND 30
