-- Each invoice with its six exception kinds and whether any applies.
WITH f AS (
    SELECT
        invoice_id,
        CASE WHEN lower(late_payment_flag) IN ('true', '1', 'yes') THEN 1 ELSE 0 END AS is_late_payment,
        CASE WHEN lower(potential_duplicate_invoice_flag) IN ('true', '1', 'yes') THEN 1 ELSE 0 END AS is_potential_duplicate_review,
        CASE WHEN lower(missing_gl_code_flag) IN ('true', '1', 'yes') THEN 1 ELSE 0 END AS is_missing_gl_code,
        CASE WHEN lower(compliance_flag) IN ('true', '1', 'yes') THEN 1 ELSE 0 END AS is_compliance_exception,
        CASE WHEN approval_status = 'Pending' THEN 1 ELSE 0 END AS is_pending_approval,
        CASE WHEN approval_status = 'Rejected' THEN 1 ELSE 0 END AS is_rejected
    FROM vendor_invoices
)
SELECT *,
    greatest(is_late_payment, is_potential_duplicate_review, is_missing_gl_code,
             is_compliance_exception, is_pending_approval, is_rejected) AS has_invoice_exception
FROM f
