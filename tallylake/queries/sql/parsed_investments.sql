-- The first copy of each investment in the newest snapshot, with its reject reason.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(units, ' *[+-]?\d+ *')
            THEN try_cast(trim(units, ' ') AS INTEGER) END AS typed_units,
        CASE WHEN regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(price, ' ') AS DECIMAL(12, 2)) END AS typed_price,
        CASE WHEN regexp_full_match(trade_date, '\d{4}-\d\d-\d\d') AND trade_date >= '0001'
            THEN try_cast(trade_date AS DATE) END AS typed_date
    FROM raw_investments
    WHERE ingest_date = (SELECT max(ingest_date) FROM raw_investments)
    QUALIFY row_number() OVER (
        PARTITION BY investment_id ORDER BY customer_id, product, units, price, trade_date
    ) = 1
)
SELECT *,
    CASE
        WHEN investment_id IS NULL THEN 'null_investment_id'
        WHEN customer_id IS NULL THEN 'null_customer_id'
        WHEN typed_units IS NULL OR typed_units <= 0 THEN 'invalid_units'
        WHEN typed_price IS NULL OR try_cast(price AS DOUBLE) <= 0 THEN 'invalid_price'
        WHEN typed_date IS NULL THEN 'invalid_trade_date'
        WHEN customer_id NOT IN (SELECT customer_id FROM load_customers) THEN 'orphan_customer'
    END AS reject_reason
FROM parsed
