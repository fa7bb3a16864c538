-- The headline columns of the nine business answers, stacked.
WITH stacked (question, key_1, key_2, amount, figure) AS (
    SELECT 'monthly_volume', year::VARCHAR, month::VARCHAR, debit_total, txns FROM monthly_volume
    UNION ALL
    SELECT 'mom_growth', year::VARCHAR, month::VARCHAR, spend::DECIMAL(38, 2), mom_pct
    FROM mom_growth
    UNION ALL
    SELECT 'top_customers', customer_id, segment, total_spend, txns FROM top_customers
    UNION ALL
    SELECT 'category_share', category, NULL, total, pct_of_total FROM category_share
    UNION ALL
    SELECT 'account_type_cashflow', account_type, NULL, net_flow, accounts
    FROM account_type_cashflow
    UNION ALL
    SELECT 'segment_profile', segment, NULL, total_spend, spend_per_customer FROM segment_profile
    UNION ALL
    SELECT 'portfolio_by_segment', segment, product, invested, rank_in_segment
    FROM portfolio_by_segment
    UNION ALL
    SELECT 'outlier_transactions', txn_id, customer_id, amount, z_score FROM outlier_transactions
    UNION ALL
    SELECT 'spend_concentration', decile::VARCHAR, NULL, spend, pct_of_total
    FROM spend_concentration
)
SELECT question, key_1, key_2, amount::DECIMAL(38, 2) AS amount, figure::DOUBLE AS figure
FROM stacked
