-- Per property and vendor: invoices, spend, exceptions and exception rate.
WITH f AS (
    SELECT property_id, vendor_id, invoice_amount,
        CASE WHEN lower(late_payment_flag) IN ('true', '1', 'yes') OR lower(potential_duplicate_invoice_flag) IN ('true', '1', 'yes')
              OR lower(missing_gl_code_flag) IN ('true', '1', 'yes') OR lower(compliance_flag) IN ('true', '1', 'yes')
              OR approval_status IN ('Pending', 'Rejected') THEN 1 ELSE 0 END AS exc
    FROM vendor_invoices
), g AS (
    SELECT property_id, vendor_id, count(*) AS invoice_count, sum(invoice_amount) AS spend,
        CAST(sum(exc) AS BIGINT) AS exception_invoice_count
    FROM f GROUP BY property_id, vendor_id
)
SELECT g.property_id, p.address AS property_address, pm.property_manager_name, g.vendor_id,
       v.vendor_name AS vendor_master_name, g.invoice_count,
       CAST(g.spend AS DECIMAL(18,2)) AS total_invoice_amount, g.exception_invoice_count,
       CAST(CAST((2000 * exception_invoice_count + invoice_count) // (2 * invoice_count) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(9,1)) AS exception_rate_pct
FROM g
JOIN property_base p ON g.property_id = p.property_id
LEFT JOIN property_managers pm ON p.property_manager_id = pm.property_manager_id
LEFT JOIN vendor_master v ON g.vendor_id = v.vendor_id
