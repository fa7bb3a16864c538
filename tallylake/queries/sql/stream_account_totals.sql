-- Each account's net flow beside its latest transaction.
SELECT account_id, count(*) OVER account AS txn_count,
    (sum(CASE WHEN txn_type = 'DEBIT' THEN -amount WHEN txn_type IS NULL THEN 0 ELSE amount END)
        OVER account)::DECIMAL(23, 2) AS net_flow,
    txn_date AS last_txn_date, txn_id AS last_txn_id, amount AS last_amount
FROM stored_transactions
WINDOW account AS (PARTITION BY account_id)
QUALIFY row_number() OVER (account ORDER BY txn_date DESC, txn_id DESC) = 1
