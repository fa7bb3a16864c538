-- Each stored month without the batches after May 2026.
WITH judged AS (
    SELECT year, month, amount, category, c.customer_id, t.ingest_date > '2026-05-31' AS gone,
        NOT gone AND c.customer_id IS NOT NULL AS counted
    FROM stored_transactions t
    LEFT JOIN stored_accounts a USING (account_id)
    LEFT JOIN stored_customers c ON c.customer_id = a.customer_id
)
SELECT year, month,
    CASE WHEN bool_and(gone) THEN 'dropped' WHEN bool_or(gone) THEN 'rebuilt' ELSE 'untouched' END
        AS action,
    count(*) FILTER (gone) AS removed_rows,
    coalesce(sum(amount) FILTER (gone), 0)::DECIMAL(22, 2) AS removed_amount,
    count(*) FILTER (NOT gone) AS typed_rows, count(*) FILTER (counted) AS fact_rows,
    coalesce(sum(amount) FILTER (counted), 0)::DECIMAL(22, 2) AS total_amount,
    count(DISTINCT customer_id) FILTER (counted) AS customer_rows,
    count(DISTINCT [category]) FILTER (counted) AS category_rows
FROM judged
GROUP BY year, month
