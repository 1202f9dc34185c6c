WITH dated AS (
    SELECT property_id, tenant_id, aging_bucket,
        date_trunc('month', CASE WHEN regexp_full_match(month, '\d{4}-\d\d-\d\d') THEN TRY_CAST(month AS DATE) END)::DATE AS month
    FROM accounts_receivable
), buckets AS (
    SELECT property_id, tenant_id, month, max(CASE aging_bucket WHEN 'Current' THEN 1 WHEN '1-30' THEN 2 WHEN '31-60' THEN 3
        WHEN '61-90' THEN 4 WHEN '90+' THEN 5 ELSE 0 END) AS bucket
    FROM dated WHERE month IS NOT NULL GROUP BY ALL
), moves AS (
    SELECT a.month, a.bucket AS aging_bucket_rank, b.bucket AS next_aging_bucket_rank, count(*) AS tenant_count
    FROM buckets a LEFT JOIN buckets b ON a.property_id IS NOT DISTINCT FROM b.property_id
        AND a.tenant_id IS NOT DISTINCT FROM b.tenant_id AND b.month = a.month + INTERVAL 1 MONTH
    WHERE a.month < (SELECT max(month) FROM buckets) GROUP BY ALL
)
SELECT *, round(tenant_count::DECIMAL(18, 8) / sum(tenant_count) OVER (PARTITION BY month, aging_bucket_rank), 4)::DECIMAL(9, 4) AS roll_rate
FROM moves
