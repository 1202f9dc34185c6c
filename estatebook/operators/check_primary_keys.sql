-- Per keyed table: rows repeating an earlier key value (nulls as one value) plus rows with no key.
WITH k AS (
    SELECT 'property_base' AS area, 'property_id' AS col, CAST(property_id AS VARCHAR) AS v, property_id IS NULL AS missing FROM property_base
    UNION ALL SELECT 'property_managers', 'property_manager_id', CAST(property_manager_id AS VARCHAR), property_manager_id IS NULL FROM property_managers
    UNION ALL SELECT 'tenants', 'tenant_id', CAST(tenant_id AS VARCHAR), tenant_id IS NULL FROM tenants
    UNION ALL SELECT 'vendor_master', 'vendor_id', CAST(vendor_id AS VARCHAR), vendor_id IS NULL FROM vendor_master
    UNION ALL SELECT 'monthly_financials', 'financial_id', CAST(financial_id AS VARCHAR), financial_id IS NULL FROM monthly_financials
    UNION ALL SELECT 'accounts_receivable', 'ar_id', CAST(ar_id AS VARCHAR), ar_id IS NULL FROM accounts_receivable
    UNION ALL SELECT 'vendor_invoices', 'invoice_id', CAST(invoice_id AS VARCHAR), invoice_id IS NULL FROM vendor_invoices
    UNION ALL SELECT 'work_orders', 'work_order_id', CAST(work_order_id AS VARCHAR), work_order_id IS NULL FROM work_orders
    UNION ALL SELECT 'compliance_reviews', 'review_id', CAST(review_id AS VARCHAR), review_id IS NULL FROM compliance_reviews
    UNION ALL SELECT 'leasing_pipeline', 'opportunity_id', CAST(opportunity_id AS VARCHAR), opportunity_id IS NULL FROM leasing_pipeline
), s AS (
    SELECT area, col,
           count(*) - count(DISTINCT v) - max(CASE WHEN missing THEN 1 ELSE 0 END) AS dups,
           count(*) FILTER (WHERE missing) AS nulls
    FROM k GROUP BY area, col
)
SELECT area, 'primary key ' || col AS "check",
       CASE WHEN dups + nulls = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(dups + nulls AS BIGINT) AS failures,
       CAST(dups AS VARCHAR) || ' repeated, ' || CAST(nulls AS VARCHAR) || ' missing' AS detail
FROM s
