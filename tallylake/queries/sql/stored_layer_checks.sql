-- The nine checks of the typed tables.
WITH t AS (
    SELECT s.*, open_date, count(*) OVER (PARTITION BY txn_id) AS copies
    FROM stored_transactions s LEFT JOIN stored_accounts a ON a.account_id = s.account_id
), checks (check_name, rows_checked, rows_failed) AS (
    SELECT 'txn_account_known', count(*), count(*) FILTER (open_date IS NULL) FROM t
    UNION ALL
    SELECT 'txn_type_known', count(*),
        count(*) FILTER (txn_type IS NULL OR txn_type NOT IN ('DEBIT', 'CREDIT'))
    FROM t
    UNION ALL
    SELECT 'txn_category_filled', count(*), count(*) FILTER (coalesce(category, '') = '') FROM t
    UNION ALL
    SELECT 'txn_amount_positive', count(*), count(*) FILTER (amount <= 0) FROM t
    UNION ALL
    SELECT 'txn_id_unique', count(*), count(*) FILTER (copies > 1) FROM t
    UNION ALL
    SELECT 'txn_not_in_future', count(*), count(*) FILTER (txn_date > ingest_date::DATE) FROM t
    UNION ALL
    SELECT 'txn_after_opening', count(*), count(*) FILTER (txn_date < open_date) FROM t
    UNION ALL
    SELECT 'account_customer_known', count(*), count(*) FILTER (signup_date IS NULL)
    FROM stored_accounts LEFT JOIN stored_customers USING (customer_id)
    UNION ALL
    SELECT 'investment_customer_known', count(*), count(*) FILTER (signup_date IS NULL)
    FROM stored_investments LEFT JOIN stored_customers USING (customer_id)
)
SELECT *, CASE WHEN rows_failed = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM checks
