-- The balance after each transaction: the stored balance less all later movements.
WITH signed AS (
    SELECT account_id, txn_id, txn_date, balance,
        CASE WHEN txn_type = 'DEBIT' THEN -amount WHEN txn_type IS NULL THEN 0 ELSE amount END
            AS signed_amount
    FROM stored_transactions JOIN stored_accounts USING (account_id)
)
SELECT account_id, row_number() OVER lines AS line_no, txn_id, txn_date, signed_amount,
    (balance - coalesce(
        sum(signed_amount) OVER (lines ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0
    ))::DECIMAL(23, 2) AS balance_after
FROM signed
WINDOW lines AS (PARTITION BY account_id ORDER BY txn_date, txn_id)
