-- Cash flow per day and segment.
SELECT txn_date, segment, count(*) AS txn_count, sum(debit)::DECIMAL(22, 2) AS total_debit,
    sum(credit)::DECIMAL(22, 2) AS total_credit
FROM fact_flows
GROUP BY txn_date, segment
