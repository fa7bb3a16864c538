-- The fields of every line of the newest customer snapshot.
WITH newest AS (
    SELECT ingest_date, blank, CASE WHEN json_valid(line_text) THEN line_text END AS record
    FROM batch_lines WHERE dataset = 'customers'
    QUALIFY ingest_date = max(ingest_date) OVER ()
)
SELECT record ->> 'customer_id' AS customer_id, record ->> 'name' AS name,
    record ->> 'email' AS email, record ->> 'city' AS city, record ->> 'segment' AS segment,
    record ->> 'signup_date' AS signup_date, record IS NULL AS malformed, ingest_date
FROM newest WHERE NOT blank
