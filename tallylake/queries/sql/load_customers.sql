-- The valid customers of the newest snapshot, standardized.
SELECT customer_id, trim(name, ' ') AS name, lower(trim(email, ' ')) AS email,
    trim(city, ' ') AS city,
    array_to_string(list_transform(string_split(lower(trim(segment, ' ')), ' '),
        lambda word: upper(word[1]) || word[2:]), ' ') AS segment,
    typed_date AS signup_date, ingest_date
FROM parsed_customers
WHERE reject_reason IS NULL
