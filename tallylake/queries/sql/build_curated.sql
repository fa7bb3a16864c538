-- The control totals of the five curated tables.
WITH figures (table_name, row_count, source_rows, control_total) AS (
    SELECT 'fact_transactions', count(*), count(*), sum(amount) FROM fact_transactions
    UNION ALL
    SELECT 'monthly_spend_by_customer', count(*), sum(txn_count), sum(total_debit + total_credit)
    FROM monthly_spend_by_customer
    UNION ALL
    SELECT 'category_summary_monthly', count(*), sum(txn_count), sum(total_amount)
    FROM category_summary_monthly
    UNION ALL
    SELECT 'account_summary', count(*), sum(txn_count), sum(total_debit + total_credit)
    FROM account_summary
    UNION ALL
    SELECT 'portfolio_summary', count(*), sum(num_trades), sum(total_invested)
    FROM portfolio_summary
)
SELECT table_name, row_count, coalesce(source_rows, 0)::BIGINT AS source_rows,
    coalesce(control_total, 0)::DECIMAL(38, 2) AS control_total
FROM figures
