-- Per input table: null cells outside the declared nullable columns fail; null cells in declared ones warn.
WITH cells AS (
    SELECT 'property_base' AS area, name, value FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM property_base) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'property_managers', name, value FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM property_managers) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'tenants', name, value FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM tenants) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'vendor_master', name, value FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM vendor_master) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'monthly_financials', name, value FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM monthly_financials) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'accounts_receivable', name, value FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM accounts_receivable) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'vendor_invoices', name, value FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM vendor_invoices) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'work_orders', name, value FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM work_orders) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'compliance_reviews', name, value FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM compliance_reviews) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'leasing_pipeline', name, value FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM leasing_pipeline) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'monthly_summary_inputs', name, value FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM monthly_summary_inputs) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_comparables', name, value FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_comparables) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
), declared(area, name) AS (
    -- The columns each table documents as nullable, in the order they are declared.
    VALUES ('vendor_invoices', 'gl_code'), ('vendor_invoices', 'paid_date'),
           ('work_orders', 'tenant_id'), ('work_orders', 'closed_date'), ('work_orders', 'days_to_close'),
           ('raw_comparables', 'year_built'), ('raw_comparables', 'estimated_expense'), ('raw_comparables', 'full_market_value')
), tagged AS (
    SELECT c.area, c.value IS NULL AS is_null, d.name IS NOT NULL AS is_declared
    FROM cells c LEFT JOIN declared d ON c.area = d.area AND c.name = d.name
), per_table AS (
    SELECT area,
           count(*) FILTER (WHERE is_null AND NOT is_declared) AS required_nulls,
           count(*) FILTER (WHERE is_null AND is_declared) AS declared_nulls
    FROM tagged GROUP BY area
)
SELECT area, 'unexpected null values' AS "check",
       CASE WHEN required_nulls = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(required_nulls AS BIGINT) AS failures,
       CAST(required_nulls AS VARCHAR) || ' null cells in required columns' AS detail
FROM per_table
UNION ALL
SELECT p.area, 'documented nullable fields', 'WARN', CAST(p.declared_nulls AS BIGINT),
       CAST(p.declared_nulls AS VARCHAR) || ' null cells in ' || l.names
FROM per_table p
JOIN (SELECT area, string_agg(name, ', ') AS names FROM declared GROUP BY area) l ON p.area = l.area
WHERE p.declared_nulls > 0
