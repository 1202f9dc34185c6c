-- BI table rows of invoice_exceptions: its listed columns, already at display precision.
WITH r AS (
WITH f AS (
    SELECT
        vendor_id, vendor_name, property_id, invoice_amount,
        CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(invoice_date AS DATE) END AS d,
        CASE WHEN lower(late_payment_flag) IN ('true', '1', 'yes') THEN 1 ELSE 0 END AS late,
        CASE WHEN lower(potential_duplicate_invoice_flag) IN ('true', '1', 'yes') THEN 1 ELSE 0 END AS dup,
        CASE WHEN lower(missing_gl_code_flag) IN ('true', '1', 'yes') THEN 1 ELSE 0 END AS gl,
        CASE WHEN lower(compliance_flag) IN ('true', '1', 'yes') THEN 1 ELSE 0 END AS comp,
        CASE WHEN approval_status = 'Pending' THEN 1 ELSE 0 END AS pend,
        CASE WHEN approval_status = 'Rejected' THEN 1 ELSE 0 END AS rej
    FROM vendor_invoices
), g AS (
    SELECT vendor_id, vendor_name,
        count(*) AS invoice_count,
        count(DISTINCT property_id) AS properties_impacted,
        sum(invoice_amount) AS total_invoice_amount,
        CAST(sum(greatest(late, dup, gl, comp, pend, rej)) AS BIGINT) AS exception_invoice_count,
        CAST(sum(comp) AS BIGINT) AS compliance_exception_count,
        CAST(sum(late) AS BIGINT) AS late_payment_count,
        CAST(sum(dup) AS BIGINT) AS potential_duplicate_review_count,
        CAST(sum(gl) AS BIGINT) AS missing_gl_code_count,
        CAST(sum(pend) AS BIGINT) AS pending_approval_count,
        CAST(sum(rej) AS BIGINT) AS rejected_invoice_count,
        min(d) AS first_invoice_date,
        max(d) AS latest_invoice_date
    FROM f GROUP BY vendor_id, vendor_name
)
SELECT
    g.vendor_id, g.vendor_name, v.default_invoice_category, invoice_count, properties_impacted,
    CAST(total_invoice_amount AS DECIMAL(18,2)) AS total_invoice_amount,
    exception_invoice_count,
    CAST(CAST((2000 * exception_invoice_count + invoice_count) // (2 * invoice_count) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(9,1)) AS exception_rate_pct,
    compliance_exception_count, late_payment_count, potential_duplicate_review_count, missing_gl_code_count,
    pending_approval_count, rejected_invoice_count, first_invoice_date, latest_invoice_date,
    CASE
        WHEN exception_invoice_count >= 100 OR 100 * exception_invoice_count >= 30 * invoice_count THEN 'High vendor exception workload'
        WHEN exception_invoice_count >= 25 THEN 'Moderate vendor exception workload'
        ELSE 'Low vendor exception workload'
    END AS vendor_exception_status
FROM g LEFT JOIN vendor_master v ON g.vendor_id = v.vendor_id
)
SELECT vendor_id, vendor_name, default_invoice_category, invoice_count, properties_impacted, total_invoice_amount, exception_invoice_count, exception_rate_pct, compliance_exception_count, late_payment_count, potential_duplicate_review_count, missing_gl_code_count, pending_approval_count, rejected_invoice_count, first_invoice_date, latest_invoice_date, vendor_exception_status
FROM r
