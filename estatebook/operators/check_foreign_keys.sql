-- Per declared reference: distinct non-null child values missing from the parent, and the first ten.
WITH o AS (
    SELECT 'property_base' AS area, 'foreign key property_manager_id -> property_manager_id' AS "check", k FROM (
        SELECT DISTINCT CAST(property_manager_id AS VARCHAR) AS k FROM property_base WHERE property_manager_id IS NOT NULL
        EXCEPT SELECT CAST(property_manager_id AS VARCHAR) FROM property_managers)
    UNION ALL SELECT 'tenants' AS area, 'foreign key property_id -> property_id' AS "check", k FROM (
        SELECT DISTINCT CAST(property_id AS VARCHAR) AS k FROM tenants WHERE property_id IS NOT NULL
        EXCEPT SELECT CAST(property_id AS VARCHAR) FROM property_base)
    UNION ALL SELECT 'monthly_financials' AS area, 'foreign key property_id -> property_id' AS "check", k FROM (
        SELECT DISTINCT CAST(property_id AS VARCHAR) AS k FROM monthly_financials WHERE property_id IS NOT NULL
        EXCEPT SELECT CAST(property_id AS VARCHAR) FROM property_base)
    UNION ALL SELECT 'accounts_receivable' AS area, 'foreign key property_id -> property_id' AS "check", k FROM (
        SELECT DISTINCT CAST(property_id AS VARCHAR) AS k FROM accounts_receivable WHERE property_id IS NOT NULL
        EXCEPT SELECT CAST(property_id AS VARCHAR) FROM property_base)
    UNION ALL SELECT 'vendor_invoices' AS area, 'foreign key property_id -> property_id' AS "check", k FROM (
        SELECT DISTINCT CAST(property_id AS VARCHAR) AS k FROM vendor_invoices WHERE property_id IS NOT NULL
        EXCEPT SELECT CAST(property_id AS VARCHAR) FROM property_base)
    UNION ALL SELECT 'work_orders' AS area, 'foreign key property_id -> property_id' AS "check", k FROM (
        SELECT DISTINCT CAST(property_id AS VARCHAR) AS k FROM work_orders WHERE property_id IS NOT NULL
        EXCEPT SELECT CAST(property_id AS VARCHAR) FROM property_base)
    UNION ALL SELECT 'compliance_reviews' AS area, 'foreign key property_id -> property_id' AS "check", k FROM (
        SELECT DISTINCT CAST(property_id AS VARCHAR) AS k FROM compliance_reviews WHERE property_id IS NOT NULL
        EXCEPT SELECT CAST(property_id AS VARCHAR) FROM property_base)
    UNION ALL SELECT 'leasing_pipeline' AS area, 'foreign key property_id -> property_id' AS "check", k FROM (
        SELECT DISTINCT CAST(property_id AS VARCHAR) AS k FROM leasing_pipeline WHERE property_id IS NOT NULL
        EXCEPT SELECT CAST(property_id AS VARCHAR) FROM property_base)
    UNION ALL SELECT 'accounts_receivable' AS area, 'foreign key tenant_id -> tenant_id' AS "check", k FROM (
        SELECT DISTINCT CAST(tenant_id AS VARCHAR) AS k FROM accounts_receivable WHERE tenant_id IS NOT NULL
        EXCEPT SELECT CAST(tenant_id AS VARCHAR) FROM tenants)
    UNION ALL SELECT 'work_orders' AS area, 'foreign key tenant_id -> tenant_id' AS "check", k FROM (
        SELECT DISTINCT CAST(tenant_id AS VARCHAR) AS k FROM work_orders WHERE tenant_id IS NOT NULL
        EXCEPT SELECT CAST(tenant_id AS VARCHAR) FROM tenants)
    UNION ALL SELECT 'vendor_invoices' AS area, 'foreign key vendor_id -> vendor_id' AS "check", k FROM (
        SELECT DISTINCT CAST(vendor_id AS VARCHAR) AS k FROM vendor_invoices WHERE vendor_id IS NOT NULL
        EXCEPT SELECT CAST(vendor_id AS VARCHAR) FROM vendor_master)
    UNION ALL SELECT 'work_orders' AS area, 'foreign key vendor_id -> vendor_id' AS "check", k FROM (
        SELECT DISTINCT CAST(vendor_id AS VARCHAR) AS k FROM work_orders WHERE vendor_id IS NOT NULL
        EXCEPT SELECT CAST(vendor_id AS VARCHAR) FROM vendor_master)
), refs AS (
    SELECT 'property_base' AS area, 'foreign key property_manager_id -> property_manager_id' AS "check"
    UNION ALL SELECT 'tenants' AS area, 'foreign key property_id -> property_id' AS "check"
    UNION ALL SELECT 'monthly_financials' AS area, 'foreign key property_id -> property_id' AS "check"
    UNION ALL SELECT 'accounts_receivable' AS area, 'foreign key property_id -> property_id' AS "check"
    UNION ALL SELECT 'vendor_invoices' AS area, 'foreign key property_id -> property_id' AS "check"
    UNION ALL SELECT 'work_orders' AS area, 'foreign key property_id -> property_id' AS "check"
    UNION ALL SELECT 'compliance_reviews' AS area, 'foreign key property_id -> property_id' AS "check"
    UNION ALL SELECT 'leasing_pipeline' AS area, 'foreign key property_id -> property_id' AS "check"
    UNION ALL SELECT 'accounts_receivable' AS area, 'foreign key tenant_id -> tenant_id' AS "check"
    UNION ALL SELECT 'work_orders' AS area, 'foreign key tenant_id -> tenant_id' AS "check"
    UNION ALL SELECT 'vendor_invoices' AS area, 'foreign key vendor_id -> vendor_id' AS "check"
    UNION ALL SELECT 'work_orders' AS area, 'foreign key vendor_id -> vendor_id' AS "check"
)
SELECT refs.area, refs."check",
       CASE WHEN count(o.k) = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       count(o.k) AS failures,
       coalesce(list_slice(list_sort(list(o.k) FILTER (WHERE o.k IS NOT NULL)), 1, 10), []) AS sample
FROM refs LEFT JOIN o ON refs.area = o.area AND refs."check" = o."check"
GROUP BY refs.area, refs."check"
