-- The stored transactions and the released orphans, with their owners in the final fact table.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(amount, ' ') AS DECIMAL(12, 2)) END AS typed_amount,
        CASE WHEN regexp_full_match(txn_date, '\d{4}-\d\d-\d\d') AND txn_date >= '0001'
            THEN try_cast(txn_date AS DATE) END AS typed_date,
        year(typed_date)::INTEGER AS year, month(typed_date)::INTEGER AS month
    FROM stored_quarantine SEMI JOIN raw_accounts USING (account_id)
    WHERE reject_reason = 'orphan_account' AND txn_id IS NOT NULL
), firsts AS (
    SELECT * FROM parsed ANTI JOIN stored_transactions USING (txn_id, year, month)
    WHERE typed_amount IS NOT NULL AND try_cast(amount AS DOUBLE) > 0 AND typed_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY txn_id, year, month
        ORDER BY ingest_date, source_file, account_id, txn_date, amount, txn_type, category,
            merchant
    ) = 1
), typed AS (
    SELECT *, false AS released FROM stored_transactions
    UNION ALL
    SELECT txn_id, account_id, typed_date, typed_amount, upper(trim(txn_type, ' ')),
        array_to_string(list_transform(string_split(lower(trim(category, ' ')), ' '),
            lambda word: upper(word[1]) || word[2:]), ' '),
        trim(merchant, ' '), ingest_date, year, month, true
    FROM firsts
), owners AS (
    SELECT false AS rebuilt, account_id, customer_id, segment
    FROM stored_accounts JOIN stored_customers USING (customer_id)
    UNION ALL
    SELECT true, account_id, customer_id, segment
    FROM load_accounts JOIN load_customers USING (customer_id)
)
SELECT * EXCLUDE (rebuilt)
FROM (SELECT *, bool_or(released) OVER (PARTITION BY year, month) AS rebuilt FROM typed)
LEFT JOIN owners USING (account_id, rebuilt)
