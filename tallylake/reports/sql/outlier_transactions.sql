-- Which twenty debits of 2026 lie furthest beyond three deviations of their category?
-- The moments are exact sums of cents, so the answer does not depend on the order of the tasks.
-- Only a category's twenty largest debits can qualify, so each task passes on no more than those.
WITH debits AS (
    SELECT txn_id, customer_id, category, amount, (amount * 100)::DECIMAL(12, 0) AS cents
    FROM fact_transactions
    WHERE year = 2026 AND txn_type = 'DEBIT'
), moments AS (
    SELECT category, count(*) AS n, sum(cents) AS linear, sum(cents * cents) AS squared,
        sum(cents) div count(*) AS whole, sum(cents) % count(*) AS rest
    FROM debits
    GROUP BY category
), baselines AS (
    SELECT category, whole + double(rest) / n AS mean,
        sqrt(try_divide(double(squared - whole * (linear + rest)) - pow(rest, 2) / n, n - 1))
            AS deviation
    FROM moments
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY category ORDER BY amount DESC, txn_id, customer_id) AS place
    FROM debits
)
SELECT txn_id, customer_id, category, amount, round((cents - mean) / deviation, 1) AS z_score
FROM ranked JOIN baselines USING (category)
WHERE place <= 20 AND deviation > 0 AND cents - mean > 3 * deviation
ORDER BY z_score DESC, amount DESC, txn_id, customer_id, category
LIMIT 20
