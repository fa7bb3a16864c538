-- The figures of each category's debits of 2026 once clipping at three deviations has settled.
WITH RECURSIVE debits AS (
    SELECT category, amount, count(*) OVER (PARTITION BY category) AS size
    FROM stored_transactions WHERE year = 2026 AND txn_type = 'DEBIT' AND category IS NOT NULL
), passes (category, rounds, kept, removed, max_kept, mean_amount, sd_amount) AS (
    SELECT category, 0, count(*), 0::BIGINT, max(amount), avg(amount), stddev_samp(amount)
    FROM debits
    GROUP BY category
    UNION ALL
    SELECT category, rounds + 1, count(*), size - count(*), max(amount), avg(amount),
        stddev_samp(amount)
    FROM passes JOIN debits USING (category)
    WHERE sd_amount > 0 AND max_kept > mean_amount + 3 * sd_amount
        AND amount <= mean_amount + 3 * sd_amount
    GROUP BY category, rounds, size
)
SELECT * FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY category)
