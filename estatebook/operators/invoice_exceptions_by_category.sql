-- Per invoice category as written: volume, spend, exception counts and rate.
WITH f AS (
    SELECT invoice_category, vendor_id, property_id, invoice_amount,
        CASE WHEN lower(late_payment_flag) IN ('true', '1', 'yes') THEN 1 ELSE 0 END AS late,
        CASE WHEN lower(potential_duplicate_invoice_flag) IN ('true', '1', 'yes') THEN 1 ELSE 0 END AS dup,
        CASE WHEN lower(missing_gl_code_flag) IN ('true', '1', 'yes') THEN 1 ELSE 0 END AS gl,
        CASE WHEN lower(compliance_flag) IN ('true', '1', 'yes') THEN 1 ELSE 0 END AS comp,
        CASE WHEN approval_status = 'Pending' THEN 1 ELSE 0 END AS pend,
        CASE WHEN approval_status = 'Rejected' THEN 1 ELSE 0 END AS rej
    FROM vendor_invoices
), g AS (
    SELECT invoice_category,
        count(*) AS invoice_count,
        count(DISTINCT vendor_id) AS vendors_involved,
        count(DISTINCT property_id) AS properties_impacted,
        CAST(sum(invoice_amount) AS DECIMAL(18,2)) AS total_invoice_amount,
        CAST(sum(greatest(late, dup, gl, comp, pend, rej)) AS BIGINT) AS exception_invoice_count,
        CAST(sum(late) AS BIGINT) AS late_payment_count,
        CAST(sum(dup) AS BIGINT) AS potential_duplicate_review_count,
        CAST(sum(gl) AS BIGINT) AS missing_gl_code_count,
        CAST(sum(pend) AS BIGINT) AS pending_approval_count,
        CAST(sum(rej) AS BIGINT) AS rejected_invoice_count
    FROM f GROUP BY invoice_category
)
SELECT *,
    CAST(CAST((2000 * exception_invoice_count + invoice_count) // (2 * invoice_count) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(9,1)) AS exception_rate_pct
FROM g
