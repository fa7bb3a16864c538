-- The fact rows with their amount split into a debit and a credit side.
SELECT *,
    CASE WHEN txn_type = 'DEBIT' THEN amount ELSE 0 END AS debit,
    CASE WHEN txn_type <> 'DEBIT' THEN amount ELSE 0 END AS credit
FROM fact_transactions
