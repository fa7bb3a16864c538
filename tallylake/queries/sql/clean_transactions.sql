-- The deduplicated, valid rows of every batch, typed and standardized.
SELECT txn_id, account_id, typed_date AS txn_date, typed_amount AS amount, typed_type AS txn_type,
    typed_category AS category, typed_merchant AS merchant, ingest_date,
    year(typed_date)::INTEGER AS year, month(typed_date)::INTEGER AS month
FROM parsed_transactions
WHERE copy_no = 1 AND reject_reason IS NULL
