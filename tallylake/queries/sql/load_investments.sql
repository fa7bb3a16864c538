-- The valid investments of the newest snapshot, standardized.
SELECT investment_id, customer_id,
    array_to_string(list_transform(string_split(lower(trim(product, ' ')), ' '),
        lambda word: upper(word[1]) || word[2:]), ' ') AS product,
    typed_units AS units, typed_price AS price, typed_date AS trade_date, ingest_date
FROM parsed_investments
WHERE reject_reason IS NULL
