-- Cash flow per account type.
SELECT account_type, count(DISTINCT account_id) AS accounts, count(*) AS txns,
    sum(credit)::DECIMAL(22, 2) AS credits, sum(debit)::DECIMAL(22, 2) AS debits,
    sum(credit - debit)::DECIMAL(23, 2) AS net_flow
FROM fact_flows
GROUP BY account_type
ORDER BY net_flow DESC, account_type
