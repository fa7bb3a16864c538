-- The rejects of the three newest snapshots, with the value that each reason is about.
SELECT 'customers' AS dataset, customer_id AS record_id, reject_reason,
    CASE reject_reason WHEN 'invalid_signup_date' THEN signup_date END AS bad_value, ingest_date
FROM parsed_customers WHERE reject_reason IS NOT NULL
UNION ALL
SELECT 'accounts', account_id, reject_reason,
    CASE reject_reason
        WHEN 'invalid_open_date' THEN open_date
        WHEN 'invalid_balance' THEN balance
        WHEN 'orphan_customer' THEN customer_id
    END,
    ingest_date
FROM parsed_accounts WHERE reject_reason IS NOT NULL
UNION ALL
SELECT 'investments', investment_id, reject_reason,
    CASE reject_reason
        WHEN 'invalid_units' THEN units
        WHEN 'invalid_price' THEN price
        WHEN 'invalid_trade_date' THEN trade_date
        WHEN 'orphan_customer' THEN customer_id
    END,
    ingest_date
FROM parsed_investments WHERE reject_reason IS NOT NULL
