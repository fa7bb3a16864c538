-- Debits that share account, day, merchant and amount.
SELECT account_id, txn_date, merchant, amount, count(*) AS charges, min(txn_id) AS first_txn_id,
    (sum(amount) - amount)::DECIMAL(22, 2) AS excess_amount
FROM stored_transactions WHERE txn_type = 'DEBIT' AND merchant IS NOT NULL
GROUP BY account_id, txn_date, merchant, amount
HAVING count(*) > 1
