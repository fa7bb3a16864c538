-- The five leading merchants of each month and category.
SELECT year, month, category,
    (row_number() OVER (market ORDER BY sum(amount) DESC, merchant))::INTEGER AS position,
    merchant, count(*) AS txns, sum(amount)::DECIMAL(22, 2) AS total_spend,
    sum(amount) / nullif(sum(sum(amount)) OVER market, 0) AS share
FROM stored_transactions
WHERE txn_type = 'DEBIT' AND category IS NOT NULL AND merchant IS NOT NULL
GROUP BY year, month, category, merchant
WINDOW market AS (PARTITION BY year, month, category)
QUALIFY position <= 5
