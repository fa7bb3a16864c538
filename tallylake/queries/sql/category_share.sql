-- Each category's share of all money moved.
SELECT category, sum(amount)::DECIMAL(22, 2) AS total,
    round(sum(amount) * 1000000 / nullif(sum(sum(amount)) OVER () * 100, 0)) / 100 AS pct_of_total
FROM fact_transactions
GROUP BY category
ORDER BY total DESC, category
