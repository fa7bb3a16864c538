-- Least-squares lines through each series' months, empty ones included, extended by three.
WITH monthly AS (
    SELECT segment, category, year * 12 + month - 1 AS month_no, sum(amount) AS spend
    FROM fact_debits
    GROUP BY segment, category, year, month
), spans AS (
    SELECT DISTINCT segment, category, min(month_no) OVER () AS low, max(month_no) OVER () AS high
    FROM monthly
), filled AS (
    SELECT segment, category, month_no, sum(spend) AS spend
    FROM (
        SELECT * FROM monthly
        UNION ALL
        SELECT segment, category, unnest(range(low, high + 1)), 0 FROM spans
    )
    GROUP BY segment, category, month_no
), lines AS (
    SELECT segment, category, avg(spend) AS level, avg(month_no) AS middle,
        (count(*) * sum(month_no * spend) - sum(month_no)::BIGINT * sum(spend))
            / greatest(count(*) * sum(month_no * month_no) - sum(month_no) * sum(month_no), 1)
            AS slope,
        max(month_no) + unnest([1, 2, 3]) AS ahead
    FROM filled
    GROUP BY segment, category
)
SELECT segment, category, (ahead // 12)::INTEGER AS year, (ahead % 12 + 1)::INTEGER AS month, slope,
    greatest(level + slope * (ahead - middle), 0) AS forecast
FROM lines
