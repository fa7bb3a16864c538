-- Which investment products attract the most money in each segment? Ties share a rank.
SELECT *, rank() OVER (PARTITION BY segment ORDER BY invested DESC) AS rank_in_segment
FROM (
    SELECT segment, product, count(*) AS investors, sum(num_trades) AS trades,
        sum(total_invested) AS invested
    FROM portfolio_summary
    GROUP BY ALL
)
ORDER BY segment NULLS LAST, rank_in_segment, product NULLS LAST
