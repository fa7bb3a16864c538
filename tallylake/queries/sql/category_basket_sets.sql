-- The sets of categories in at least 2% of the baskets, by listing every basket's subsets.
WITH RECURSIVE items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, year, month) AS basket, category
    FROM fact_debits WHERE category IS NOT NULL
), all_baskets AS (
    SELECT max(basket) FROM items
), common AS (
    SELECT * FROM items QUALIFY count(*) OVER (PARTITION BY category) * 50 >= (FROM all_baskets)
), subsets (basket, categories) AS (
    SELECT basket, [category] FROM common
    UNION ALL
    SELECT basket, list_append(categories, category)
    FROM subsets JOIN common USING (basket)
    WHERE category > categories[-1]
)
SELECT categories, count(*) AS baskets, count(*) / (FROM all_baskets) AS support
FROM subsets WHERE len(categories) > 1
GROUP BY categories
HAVING count(*) * 50 >= (FROM all_baskets)
