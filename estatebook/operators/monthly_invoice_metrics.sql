-- Invoices per invoice month (first seven characters of the date text plus '-01').
WITH f AS (
    SELECT *,
        CASE WHEN regexp_full_match(substr(invoice_date, 1, 7) || '-01', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(substr(invoice_date, 1, 7) || '-01' AS DATE) END AS m
    FROM vendor_invoices
)
SELECT
    m AS month,
    count(*) AS invoice_count,
    CAST(sum(invoice_amount) AS DECIMAL(18,2)) AS invoice_amount,
    CAST(sum(CASE WHEN lower(compliance_flag) IN ('true', '1', 'yes') THEN 1 ELSE 0 END) AS BIGINT) AS invoice_exception_count,
    CAST(sum(CASE WHEN lower(late_payment_flag) IN ('true', '1', 'yes') THEN 1 ELSE 0 END) AS BIGINT) AS late_invoice_count,
    CAST(sum(CASE WHEN lower(potential_duplicate_invoice_flag) IN ('true', '1', 'yes') THEN 1 ELSE 0 END) AS BIGINT) AS potential_duplicate_review_count,
    CAST(sum(CASE WHEN lower(missing_gl_code_flag) IN ('true', '1', 'yes') THEN 1 ELSE 0 END) AS BIGINT) AS missing_gl_code_count,
    CAST(sum(CASE WHEN approval_status = 'Pending' THEN 1 ELSE 0 END) AS BIGINT) AS pending_invoice_count,
    CAST(sum(CASE WHEN approval_status = 'Rejected' THEN 1 ELSE 0 END) AS BIGINT) AS rejected_invoice_count
FROM f WHERE m IS NOT NULL
GROUP BY m
