-- The fact rows that are debits.
SELECT * FROM fact_transactions WHERE txn_type = 'DEBIT'
