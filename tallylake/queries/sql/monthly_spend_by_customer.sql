-- Cash flow per month and customer.
SELECT year, month, customer_id, segment, count(*) AS txn_count,
    sum(debit)::DECIMAL(22, 2) AS total_debit, sum(credit)::DECIMAL(22, 2) AS total_credit,
    sum(credit - debit)::DECIMAL(23, 2) AS net_flow
FROM fact_flows
GROUP BY year, month, customer_id, segment
