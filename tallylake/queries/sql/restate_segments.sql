-- The fact volume whose segment differs from that in the newest snapshot.
SELECT year, month, f.segment AS old_segment, c.segment AS new_segment,
    count(DISTINCT customer_id) AS customers, count(*) AS txn_count,
    sum(amount)::DECIMAL(22, 2) AS total_amount
FROM fact_transactions f JOIN load_customers c USING (customer_id)
WHERE f.segment IS DISTINCT FROM c.segment
GROUP BY year, month, f.segment, c.segment
