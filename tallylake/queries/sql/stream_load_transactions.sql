-- The first valid delivered row of each id and month.
SELECT txn_id, account_id, typed_date AS txn_date, typed_amount AS amount, typed_type AS txn_type,
    typed_category AS category, typed_merchant AS merchant, ingest_date,
    year(typed_date)::INTEGER AS year, month(typed_date)::INTEGER AS month
FROM parsed_transactions t WHERE reject_reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY txn_id, year(typed_date), month(typed_date)
    ORDER BY ingest_date, source_file, account_id, t.txn_date, t.amount, t.txn_type, t.category,
        t.merchant
) = 1
