-- The delivered numbers and dates that cannot be parsed, grouped by what they look like.
WITH fields (dataset, ingest_date, field, value) AS (
    SELECT 'transactions', ingest_date, unnest(['txn_date', 'amount']), unnest([txn_date, amount])
    FROM raw_transactions
    UNION ALL
    SELECT 'customers', ingest_date, 'signup_date', signup_date FROM raw_customers
    UNION ALL
    SELECT 'accounts', ingest_date, unnest(['open_date', 'balance']), unnest([open_date, balance])
    FROM raw_accounts
    UNION ALL
    SELECT 'investments', ingest_date, unnest(['units', 'price', 'trade_date']),
        unnest([units, price, trade_date])
    FROM raw_investments
)
SELECT dataset, field,
    regexp_replace(regexp_replace(value, '\pL+', 'a', 'g'), '[0-9]', '9', 'g') AS shape,
    count(*) AS row_count, min(value) AS example, min(ingest_date) AS first_seen,
    max(ingest_date) AS last_seen
FROM fields
WHERE value IS NOT NULL AND NOT CASE
    WHEN field LIKE '%date' THEN regexp_full_match(value, '\d{4}-\d\d-\d\d') AND value >= '0001'
        AND try_cast(value AS DATE) IS NOT NULL
    WHEN field = 'units' THEN regexp_full_match(value, ' *[+-]?\d+ *')
        AND try_cast(trim(value, ' ') AS INTEGER) IS NOT NULL
    WHEN NOT regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN false
    WHEN field = 'balance' THEN try_cast(trim(value, ' ') AS DECIMAL(14, 2)) IS NOT NULL
    ELSE try_cast(trim(value, ' ') AS DECIMAL(12, 2)) IS NOT NULL
END
GROUP BY dataset, field, shape
