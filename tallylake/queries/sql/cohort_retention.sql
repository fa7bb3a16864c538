-- The active share of each signup month's customers in each later month.
WITH members AS (
    SELECT customer_id, signup_date, strftime(signup_date, '%Y-%m') AS cohort,
        count(*) OVER (PARTITION BY strftime(signup_date, '%Y-%m')) AS cohort_size
    FROM stored_customers
), activity AS (
    SELECT *, ((year - year(signup_date)) * 12 + month - month(signup_date))::INTEGER AS age
    FROM fact_transactions JOIN members USING (customer_id)
)
SELECT cohort, age AS months_since_signup, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) / cohort_size AS retention
FROM activity WHERE age >= 0
GROUP BY cohort, age, cohort_size
