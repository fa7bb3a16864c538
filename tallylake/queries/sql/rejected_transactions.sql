-- The deduplicated rows of every batch that break a rule, as they were delivered.
SELECT txn_id, account_id, txn_date, amount, txn_type, category, merchant, reject_reason,
    source_file, ingest_date
FROM parsed_transactions
WHERE copy_no = 1 AND reject_reason IS NOT NULL
