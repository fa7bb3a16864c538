-- Which account types have net inflow or outflow, and how active are they?
SELECT *, credits - debits AS net_flow
FROM (
    SELECT account_type, count(*) AS accounts, sum(txn_count) AS txns,
        sum(total_credit)::DECIMAL(22, 2) AS credits, sum(total_debit)::DECIMAL(22, 2) AS debits
    FROM account_summary
    GROUP BY ALL
)
ORDER BY net_flow DESC, account_type NULLS LAST
