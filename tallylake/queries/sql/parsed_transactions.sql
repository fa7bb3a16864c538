-- Every delivered transaction with its typed values, its reject reason and its rank among the
-- copies of its id in its batch.
WITH parsed AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY ingest_date, txn_id
            ORDER BY source_file, account_id, txn_date, amount, txn_type, category, merchant
        ) AS copy_no,
        CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(amount, ' ') AS DECIMAL(12, 2)) END AS typed_amount,
        CASE WHEN regexp_full_match(txn_date, '\d{4}-\d\d-\d\d') AND txn_date >= '0001'
            THEN try_cast(txn_date AS DATE) END AS typed_date,
        upper(trim(txn_type, ' ')) AS typed_type,
        array_to_string(list_transform(string_split(lower(trim(category, ' ')), ' '),
            lambda word: upper(word[1]) || word[2:]), ' ') AS typed_category,
        trim(merchant, ' ') AS typed_merchant
    FROM raw_transactions
)
SELECT *,
    CASE
        WHEN txn_id IS NULL THEN 'null_txn_id'
        WHEN typed_amount IS NULL THEN 'null_or_invalid_amount'
        WHEN try_cast(amount AS DOUBLE) <= 0 THEN 'non_positive_amount'
        WHEN typed_date IS NULL THEN 'invalid_date'
        WHEN NOT EXISTS (SELECT 1 FROM raw_accounts a WHERE a.account_id = parsed.account_id)
            THEN 'orphan_account'
    END AS reject_reason
FROM parsed
