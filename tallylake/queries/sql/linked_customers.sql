-- The least id and the number of the customers that each customer can reach through links.
WITH RECURSIVE people AS (
    SELECT customer_id, nullif(lower(trim(email, ' ')), '') AS email,
        nullif(lower(trim(name, ' ')), '') AS name, nullif(lower(trim(city, ' ')), '') AS city
    FROM stored_customers
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM people a JOIN people b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id FROM people a JOIN people b USING (name, city)
), reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM people
    UNION
    SELECT customer_id, other FROM reach JOIN links ON reached = one
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY customer_id
