-- The debits of 2026 above the far fence of their category.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY amount) AS place,
        count(*) OVER (PARTITION BY category) AS size
    FROM fact_debits WHERE year = 2026 AND category IS NOT NULL
), fences AS (
    SELECT category, max(amount) FILTER (place = (size + 3) // 4) AS q1,
        max(amount) FILTER (place = (3 * size + 3) // 4) AS q3,
        (q3 + 3 * (q3 - q1))::DECIMAL(14, 2) AS fence
    FROM ranked
    GROUP BY category
)
SELECT txn_id, txn_date, customer_id, category, amount, q1, q3, fence
FROM ranked JOIN fences USING (category)
WHERE amount > fence
