-- Which categories dominate, and what share of all money moved has each?
WITH categories AS (
    SELECT category, sum(total_amount)::DECIMAL(22, 2) AS total
    FROM category_summary_monthly
    GROUP BY ALL
)
SELECT category, total,
    double(round(try_divide(100 * total, (SELECT sum(total)::DECIMAL(22, 2) FROM categories)), 2))
        AS pct_of_total
FROM categories
ORDER BY total DESC, category NULLS LAST
