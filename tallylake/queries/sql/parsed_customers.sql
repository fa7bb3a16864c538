-- The first copy of each customer in the newest snapshot, with its reject reason.
SELECT *,
    CASE WHEN regexp_full_match(signup_date, '\d{4}-\d\d-\d\d') AND signup_date >= '0001'
        THEN try_cast(signup_date AS DATE) END AS typed_date,
    CASE
        WHEN customer_id IS NULL THEN 'null_customer_id'
        WHEN typed_date IS NULL THEN 'invalid_signup_date'
    END AS reject_reason
FROM raw_customers
WHERE ingest_date = (SELECT max(ingest_date) FROM raw_customers)
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY name, email, city, segment, signup_date
) = 1
