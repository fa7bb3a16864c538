-- How the newest valid customers differ from the stored ones.
WITH compared AS (
    SELECT coalesce(s.customer_id, n.customer_id) AS customer_id,
        s.customer_id IS NOT NULL AS was_stored, n.customer_id IS NOT NULL AS is_loaded,
        concat_ws(',',
            CASE WHEN s.name IS DISTINCT FROM n.name THEN 'name' END,
            CASE WHEN s.email IS DISTINCT FROM n.email THEN 'email' END,
            CASE WHEN s.city IS DISTINCT FROM n.city THEN 'city' END,
            CASE WHEN s.segment IS DISTINCT FROM n.segment THEN 'segment' END,
            CASE WHEN s.signup_date IS DISTINCT FROM n.signup_date THEN 'signup_date' END
        ) AS differing
    FROM stored_customers s FULL JOIN load_customers n ON s.customer_id = n.customer_id
)
SELECT customer_id,
    CASE
        WHEN NOT was_stored THEN 'added'
        WHEN is_loaded THEN 'changed'
        WHEN customer_id IN (SELECT customer_id FROM parsed_customers) THEN 'rejected'
        ELSE 'removed'
    END AS change,
    CASE WHEN was_stored AND is_loaded THEN differing END AS changed_columns
FROM compared WHERE differing <> ''
