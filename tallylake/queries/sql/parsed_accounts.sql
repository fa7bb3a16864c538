-- The first copy of each account in the newest snapshot, with its reject reason.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(open_date, '\d{4}-\d\d-\d\d') AND open_date >= '0001'
            THEN try_cast(open_date AS DATE) END AS typed_date,
        CASE WHEN regexp_full_match(balance, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(balance, ' ') AS DECIMAL(14, 2)) END AS typed_balance
    FROM raw_accounts
    WHERE ingest_date = (SELECT max(ingest_date) FROM raw_accounts)
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY customer_id, account_type, open_date, balance, status
    ) = 1
)
SELECT *,
    CASE
        WHEN account_id IS NULL THEN 'null_account_id'
        WHEN customer_id IS NULL THEN 'null_customer_id'
        WHEN typed_date IS NULL THEN 'invalid_open_date'
        WHEN typed_balance IS NULL THEN 'invalid_balance'
        WHEN customer_id NOT IN (SELECT customer_id FROM load_customers) THEN 'orphan_customer'
    END AS reject_reason
FROM parsed
