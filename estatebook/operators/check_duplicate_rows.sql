-- Per input table: rows beyond the first copy of each full row; the raw public file only warns.
WITH t AS (
    SELECT 'property_base' AS area, (SELECT count(*) FROM property_base) - (SELECT count(*) FROM (SELECT DISTINCT * FROM property_base)) AS d
    UNION ALL SELECT 'property_managers', (SELECT count(*) FROM property_managers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM property_managers))
    UNION ALL SELECT 'tenants', (SELECT count(*) FROM tenants) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tenants))
    UNION ALL SELECT 'vendor_master', (SELECT count(*) FROM vendor_master) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vendor_master))
    UNION ALL SELECT 'monthly_financials', (SELECT count(*) FROM monthly_financials) - (SELECT count(*) FROM (SELECT DISTINCT * FROM monthly_financials))
    UNION ALL SELECT 'accounts_receivable', (SELECT count(*) FROM accounts_receivable) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts_receivable))
    UNION ALL SELECT 'vendor_invoices', (SELECT count(*) FROM vendor_invoices) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vendor_invoices))
    UNION ALL SELECT 'work_orders', (SELECT count(*) FROM work_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM work_orders))
    UNION ALL SELECT 'compliance_reviews', (SELECT count(*) FROM compliance_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM compliance_reviews))
    UNION ALL SELECT 'leasing_pipeline', (SELECT count(*) FROM leasing_pipeline) - (SELECT count(*) FROM (SELECT DISTINCT * FROM leasing_pipeline))
    UNION ALL SELECT 'monthly_summary_inputs', (SELECT count(*) FROM monthly_summary_inputs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM monthly_summary_inputs))
    UNION ALL SELECT 'raw_comparables', (SELECT count(*) FROM raw_comparables) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_comparables))
)
SELECT area, 'duplicate full rows' AS "check",
       CASE WHEN d = 0 THEN 'PASS' WHEN area = 'raw_comparables' THEN 'WARN' ELSE 'FAIL' END AS status,
       CAST(d AS BIGINT) AS failures,
       CAST(d AS VARCHAR) || ' repeated rows' AS detail
FROM t
