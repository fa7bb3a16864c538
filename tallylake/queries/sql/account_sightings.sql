-- What each snapshot says about each account.
SELECT account_id, ingest_date::DATE AS snapshot_date, customer_id,
    upper(trim(status, ' ')) AS account_status
FROM raw_accounts WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ingest_date, account_id
    ORDER BY customer_id, account_type, open_date, balance, status
) = 1
