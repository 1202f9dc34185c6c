-- Invoice text flags as 1/0 under the truth rule (lower-cased 'true', '1' or 'yes').
SELECT
    invoice_id,
    CASE WHEN lower(late_payment_flag) IN ('true', '1', 'yes') THEN 1 ELSE 0 END AS is_late_payment,
    CASE WHEN lower(potential_duplicate_invoice_flag) IN ('true', '1', 'yes') THEN 1 ELSE 0 END AS is_potential_duplicate_review,
    CASE WHEN lower(missing_gl_code_flag) IN ('true', '1', 'yes') THEN 1 ELSE 0 END AS is_missing_gl_code,
    CASE WHEN lower(compliance_flag) IN ('true', '1', 'yes') THEN 1 ELSE 0 END AS is_compliance_exception
FROM vendor_invoices
