-- Each table with and without the customers whom the newest snapshot no longer lists.
WITH newest AS (
    SELECT customer_id FROM raw_customers QUALIFY ingest_date = max(ingest_date) OVER ()
), departed AS (
    SELECT customer_id FROM stored_customers ANTI JOIN newest USING (customer_id)
    WHERE EXISTS (SELECT 1 FROM newest)
), owned (table_name, customer_id, money) AS (
    SELECT 'stored_customers', customer_id, NULL FROM stored_customers
    UNION ALL SELECT 'stored_accounts', customer_id, balance FROM stored_accounts
    UNION ALL SELECT 'stored_investments', customer_id, units * price::DECIMAL(24, 2)
    FROM stored_investments
    UNION ALL SELECT 'stored_transactions', customer_id, amount
    FROM stored_transactions LEFT JOIN stored_accounts USING (account_id)
    UNION ALL SELECT 'stored_quarantine', customer_id, NULL
    FROM stored_quarantine LEFT JOIN stored_accounts USING (account_id)
    UNION ALL SELECT 'fact_transactions', customer_id, amount FROM fact_transactions
    UNION ALL SELECT 'monthly_spend_by_customer', customer_id, total_debit + total_credit
    FROM monthly_spend_by_customer
    UNION ALL SELECT 'account_summary', customer_id, total_debit + total_credit FROM account_summary
    UNION ALL SELECT 'portfolio_summary', customer_id, total_invested FROM portfolio_summary
), judged (table_name, stays, money) AS (
    SELECT table_name, d.customer_id IS NULL, money
    FROM owned LEFT JOIN departed d USING (customer_id)
    UNION ALL
    SELECT 'category_summary_monthly', bool_or(d.customer_id IS NULL),
        sum(amount) FILTER (d.customer_id IS NULL)
    FROM fact_transactions LEFT JOIN departed d USING (customer_id)
    GROUP BY year, month, category
), names AS (
    SELECT table_name FROM build_curated
    UNION ALL
    SELECT 'stored_'
        || unnest(['transactions', 'accounts', 'customers', 'investments', 'quarantine'])
)
SELECT table_name, count(stays) AS rows_before, count(*) FILTER (stays) AS rows_after,
    CASE WHEN table_name NOT IN ('stored_customers', 'stored_quarantine')
        THEN coalesce(sum(money) FILTER (stays), 0) END::DECIMAL(38, 2) AS control_total
FROM names LEFT JOIN judged USING (table_name)
GROUP BY table_name
