-- The partitions and rows that the catalog shows before and after the latest month is added.
WITH sizes (table_name, monthly, row_count) AS (
    SELECT 'fact_transactions', true, count(*) FROM fact_transactions
    UNION ALL SELECT 'monthly_spend_by_customer', true, count(*) FROM monthly_spend_by_customer
    UNION ALL SELECT 'category_summary_monthly', true, count(*) FROM category_summary_monthly
    UNION ALL SELECT 'account_summary', false, count(*) FROM account_summary
    UNION ALL SELECT 'portfolio_summary', false, count(*) FROM portfolio_summary
), months AS (
    SELECT count(DISTINCT year * 12 + month) FROM fact_transactions
)
SELECT table_name,
    CASE WHEN monthly THEN greatest((FROM months) - 1, 0) END AS partitions_before,
    CASE WHEN monthly THEN (FROM months) END AS partitions_after,
    row_count
FROM sizes
