-- Does debit spending grow or shrink from one month with debits to the next?
SELECT year, month, double(spent) AS spend, double(spent_before) AS prev_spend,
    double(round(try_divide(100 * (spent - spent_before), spent_before), 2)) AS mom_pct
FROM (
    SELECT year, month, sum(amount) AS spent,
        lag(sum(amount)) OVER (ORDER BY year, month) AS spent_before
    FROM fact_transactions
    WHERE txn_type = 'DEBIT'
    GROUP BY year, month
)
ORDER BY year, month
