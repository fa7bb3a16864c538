-- The twenty debits of 2026 furthest beyond three deviations of their category.
WITH scored AS (
    SELECT *, (amount - avg(amount) OVER peers) / stddev_samp(amount) OVER peers AS z
    FROM fact_debits WHERE year = 2026 AND category IS NOT NULL
    WINDOW peers AS (PARTITION BY category)
    QUALIFY min(amount) OVER peers < max(amount) OVER peers
)
SELECT txn_id, customer_id, category, amount, round(z, 1) AS z_score
FROM scored WHERE z > 3
ORDER BY z_score DESC, amount DESC, txn_id, customer_id, category
LIMIT 20
