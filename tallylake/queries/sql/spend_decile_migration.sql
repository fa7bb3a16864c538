-- Customers per pair of spending deciles in 2025 and 2026.
WITH ranked AS (
    SELECT year, customer_id, sum(debit) AS spend,
        ntile(10) OVER (PARTITION BY year ORDER BY sum(debit) DESC, customer_id) AS decile
    FROM fact_flows
    GROUP BY year, customer_id
)
SELECT coalesce(a.decile, 0)::INTEGER AS decile_2025, coalesce(b.decile, 0)::INTEGER AS decile_2026,
    count(*) AS customers, coalesce(sum(a.spend), 0)::DECIMAL(22, 2) AS spend_2025,
    coalesce(sum(b.spend), 0)::DECIMAL(22, 2) AS spend_2026
FROM (FROM ranked WHERE year = 2025) a
FULL JOIN (FROM ranked WHERE year = 2026) b USING (customer_id)
GROUP BY a.decile, b.decile
