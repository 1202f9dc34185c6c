-- Per (property, tenant): receivable sums, months with a positive balance, high-priority rows, worst ranks.
SELECT
    property_id,
    tenant_id,
    CAST(sum(billed_rent) AS DECIMAL(18,2)) AS total_billed_rent,
    CAST(sum(amount_paid) AS DECIMAL(18,2)) AS total_amount_paid,
    CAST(sum(outstanding_balance) AS DECIMAL(18,2)) AS total_outstanding_balance,
    count(DISTINCT CASE WHEN outstanding_balance > 0 THEN month END) AS months_with_balance,
    CAST(sum(CASE WHEN collection_priority IN ('High', 'Critical') THEN 1 ELSE 0 END) AS BIGINT) AS high_or_critical_months,
    max(CASE aging_bucket WHEN 'Current' THEN 1 WHEN '1-30' THEN 2 WHEN '31-60' THEN 3
        WHEN '61-90' THEN 4 WHEN '90+' THEN 5 ELSE 0 END) AS worst_aging_bucket_rank,
    max(CASE collection_priority WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3
        WHEN 'Critical' THEN 4 ELSE 0 END) AS worst_collection_priority_rank
FROM accounts_receivable
GROUP BY property_id, tenant_id
