-- Rows whose duplicate flag disagrees with sharing vendor, invoice number and amount with another row.
WITH marked AS (
    SELECT coalesce(lower(potential_duplicate_invoice_flag) IN ('true', '1', 'yes'), false) AS flag,
           count(*) OVER (PARTITION BY vendor_id, invoice_number, invoice_amount) > 1 AS repeated
    FROM vendor_invoices
)
SELECT 'vendor_invoices' AS area, 'potential_duplicate_invoice_flag vs exact duplicate invoice triplets' AS "check",
       CASE WHEN n = 0 THEN 'PASS' ELSE 'WARN' END AS status, CAST(n AS BIGINT) AS failures,
       CAST(n AS VARCHAR) || ' rows where flag and triplet disagree' AS detail
FROM (SELECT count(*) FILTER (WHERE flag <> repeated) AS n FROM marked)
