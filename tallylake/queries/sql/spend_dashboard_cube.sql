-- Debits by every combination of month, segment and category.
SELECT grouping(period, segment, category)::INTEGER AS level, period, segment, category,
    count(*) AS txns, count(DISTINCT customer_id) AS customers,
    sum(amount)::DECIMAL(22, 2) AS total_spend
FROM (SELECT *, strftime(txn_date, '%Y-%m') AS period FROM fact_debits)
GROUP BY CUBE (period, segment, category)
HAVING count(*) > 0
