-- Receivables per month.
SELECT
    CAST(month AS DATE) AS month,
    CAST(sum(billed_rent) AS DECIMAL(18,2)) AS billed_rent,
    CAST(sum(amount_paid) AS DECIMAL(18,2)) AS amount_paid,
    CAST(sum(outstanding_balance) AS DECIMAL(18,2)) AS ar_outstanding_balance,
    CAST(sum(CASE WHEN collection_priority = 'Critical' THEN 1 ELSE 0 END) AS BIGINT) AS critical_ar_count,
    CAST(sum(CASE WHEN collection_priority = 'High' THEN 1 ELSE 0 END) AS BIGINT) AS high_ar_count,
    count(DISTINCT CASE WHEN outstanding_balance > 0 THEN tenant_id END) AS tenants_with_ar_balance
FROM accounts_receivable
GROUP BY 1
