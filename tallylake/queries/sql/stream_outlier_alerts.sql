-- The distinct delivered debits beyond three deviations of their category's stored 2026.
WITH baselines AS (
    SELECT category, avg(amount) AS mean, stddev_samp(amount) AS deviation
    FROM stored_transactions WHERE year = 2026 AND txn_type = 'DEBIT'
    GROUP BY category
    HAVING min(amount) < max(amount)
)
SELECT DISTINCT txn_id, b.category, typed_amount AS amount,
    (typed_amount - mean) / deviation AS z_score
FROM parsed_transactions JOIN baselines b ON b.category = typed_category
WHERE txn_id IS NOT NULL AND typed_type = 'DEBIT' AND typed_amount > mean + 3 * deviation
