-- Per declared date column: non-null values that are not a real yyyy-MM-dd date; years must lie in 1000..9999.
WITH d AS (
    SELECT 'raw_comparables' AS area, 'report_year' AS col, count(*) FILTER (WHERE report_year IS NOT NULL AND report_year NOT BETWEEN 1000 AND 9999) AS n FROM raw_comparables
    UNION ALL SELECT 'property_base', 'year_built', count(*) FILTER (WHERE year_built IS NOT NULL AND year_built NOT BETWEEN 1000 AND 9999) FROM property_base
    UNION ALL SELECT 'property_base', 'source_report_year', count(*) FILTER (WHERE source_report_year IS NOT NULL AND source_report_year NOT BETWEEN 1000 AND 9999) FROM property_base
    UNION ALL SELECT 'property_managers', 'assignment_start_date', count(*) FILTER (WHERE assignment_start_date IS NOT NULL AND NOT coalesce(regexp_full_match(assignment_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(assignment_start_date, '%Y-%m-%d') IS NOT NULL, false)) FROM property_managers
    UNION ALL SELECT 'tenants', 'lease_start_date', count(*) FILTER (WHERE lease_start_date IS NOT NULL AND NOT coalesce(regexp_full_match(lease_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(lease_start_date, '%Y-%m-%d') IS NOT NULL, false)) FROM tenants
    UNION ALL SELECT 'tenants', 'lease_end_date', count(*) FILTER (WHERE lease_end_date IS NOT NULL AND NOT coalesce(regexp_full_match(lease_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(lease_end_date, '%Y-%m-%d') IS NOT NULL, false)) FROM tenants
    UNION ALL SELECT 'monthly_financials', 'month', count(*) FILTER (WHERE month IS NOT NULL AND NOT coalesce(regexp_full_match(month, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(month, '%Y-%m-%d') IS NOT NULL, false)) FROM monthly_financials
    UNION ALL SELECT 'accounts_receivable', 'month', count(*) FILTER (WHERE month IS NOT NULL AND NOT coalesce(regexp_full_match(month, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(month, '%Y-%m-%d') IS NOT NULL, false)) FROM accounts_receivable
    UNION ALL SELECT 'compliance_reviews', 'month', count(*) FILTER (WHERE month IS NOT NULL AND NOT coalesce(regexp_full_match(month, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(month, '%Y-%m-%d') IS NOT NULL, false)) FROM compliance_reviews
    UNION ALL SELECT 'monthly_summary_inputs', 'month', count(*) FILTER (WHERE month IS NOT NULL AND NOT coalesce(regexp_full_match(month, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(month, '%Y-%m-%d') IS NOT NULL, false)) FROM monthly_summary_inputs
    UNION ALL SELECT 'vendor_invoices', 'invoice_date', count(*) FILTER (WHERE invoice_date IS NOT NULL AND NOT coalesce(regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(invoice_date, '%Y-%m-%d') IS NOT NULL, false)) FROM vendor_invoices
    UNION ALL SELECT 'vendor_invoices', 'due_date', count(*) FILTER (WHERE due_date IS NOT NULL AND NOT coalesce(regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(due_date, '%Y-%m-%d') IS NOT NULL, false)) FROM vendor_invoices
    UNION ALL SELECT 'vendor_invoices', 'paid_date', count(*) FILTER (WHERE paid_date IS NOT NULL AND NOT coalesce(regexp_full_match(paid_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(paid_date, '%Y-%m-%d') IS NOT NULL, false)) FROM vendor_invoices
    UNION ALL SELECT 'work_orders', 'opened_date', count(*) FILTER (WHERE opened_date IS NOT NULL AND NOT coalesce(regexp_full_match(opened_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(opened_date, '%Y-%m-%d') IS NOT NULL, false)) FROM work_orders
    UNION ALL SELECT 'work_orders', 'closed_date', count(*) FILTER (WHERE closed_date IS NOT NULL AND NOT coalesce(regexp_full_match(closed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(closed_date, '%Y-%m-%d') IS NOT NULL, false)) FROM work_orders
    UNION ALL SELECT 'leasing_pipeline', 'expected_lease_start', count(*) FILTER (WHERE expected_lease_start IS NOT NULL AND NOT coalesce(regexp_full_match(expected_lease_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(expected_lease_start, '%Y-%m-%d') IS NOT NULL, false)) FROM leasing_pipeline
)
SELECT area, 'date parse: ' || col AS "check", CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(n AS BIGINT) AS failures, CAST(n AS VARCHAR) || ' values do not parse' AS detail
FROM d
