-- Debit spending against the month before.
WITH monthly AS (
    SELECT year, month, sum(amount) AS now, lag(sum(amount)) OVER (ORDER BY year, month) AS prior
    FROM fact_debits
    GROUP BY year, month
)
SELECT year, month, now::DOUBLE AS spend, prior::DOUBLE AS prev_spend,
    round((now - prior) * 1000000 / nullif(prior * 100, 0)) / 100 AS mom_pct
FROM monthly
ORDER BY year, month
