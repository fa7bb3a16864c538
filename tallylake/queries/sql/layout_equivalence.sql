-- The size and total of each period answer, and where the summary's top ten can differ.
WITH answers (question, layouts, result_rows, total_spend, differing_rows) AS (
    SELECT 'quarter_category_spend', ['flat', 'partitioned'], count(*), sum(total_spend), 0
    FROM quarter_category_spend
    UNION ALL
    SELECT 'half_year_segment_spend', ['flat', 'partitioned'], count(*), sum(total_spend), 0
    FROM half_year_segment_spend
    UNION ALL
    SELECT 'period_top_customers', ['flat', 'partitioned'], count(*), sum(total_spend), 0
    FROM period_top_customers
    UNION ALL
    SELECT 'period_top_customers', ['summary'], count(s.customer_id), sum(s.total_spend),
        count(*) FILTER (s.customer_id IS NULL OR f.customer_id IS NULL)
    FROM period_top_customers_from_summary s
    FULL JOIN period_top_customers f
        ON s.customer_id = f.customer_id AND s.total_spend = f.total_spend
)
SELECT question, unnest(layouts) AS layout, result_rows,
    coalesce(total_spend, 0)::DECIMAL(22, 2) AS total_spend, differing_rows
FROM answers
