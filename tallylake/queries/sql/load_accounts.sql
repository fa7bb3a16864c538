-- The valid accounts of the newest snapshot, standardized.
SELECT account_id, customer_id,
    array_to_string(list_transform(string_split(lower(trim(account_type, ' ')), ' '),
        lambda word: upper(word[1]) || word[2:]), ' ') AS account_type,
    typed_date AS open_date, typed_balance AS balance, upper(trim(status, ' ')) AS status,
    ingest_date
FROM parsed_accounts
WHERE reject_reason IS NULL
