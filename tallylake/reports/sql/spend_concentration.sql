-- What share of all spending does each tenth of the customers account for?
-- NTILE would sort every customer in one task. Instead, equal spenders are counted together and
-- ranked within narrow bands of spending, of which there are a few thousand at most.
WITH levels AS (
    SELECT spend, count(*) AS size, floor(64 * log2(spend + 1)) AS band
    FROM (
        SELECT sum(total_debit)::DECIMAL(22, 2) AS spend
        FROM monthly_spend_by_customer
        GROUP BY customer_id
    )
    GROUP BY spend
), bands AS (
    SELECT band, sum(sum(size)) OVER (ORDER BY band DESC) - sum(size) AS ahead,
        sum(sum(size)) OVER () AS everyone
    FROM levels
    GROUP BY band
), ranked AS (
    SELECT spend, size, everyone,
        ahead + sum(size) OVER (PARTITION BY band ORDER BY spend DESC) AS last_rank
    FROM levels JOIN bands USING (band)
), portions AS (
    SELECT decile, spend,
        least(last_rank, decile * (everyone div 10) + least(decile, everyone % 10))
        - greatest(
            last_rank - size, (decile - 1) * (everyone div 10) + least(decile - 1, everyone % 10)
        ) AS members
    FROM ranked LATERAL VIEW explode(sequence(1, 10)) AS decile
), deciles AS (
    SELECT decile, sum(members) AS customers, sum(spend * members)::DECIMAL(22, 2) AS spend
    FROM portions
    WHERE members > 0
    GROUP BY decile
)
SELECT *,
    double(round(try_divide(100 * spend, (sum(spend) OVER ())::DECIMAL(22, 2)), 1)) AS pct_of_total
FROM deciles
ORDER BY decile
