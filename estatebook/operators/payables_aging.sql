WITH invoices AS (
    SELECT DISTINCT ON (invoice_id) vendor_id, invoice_amount, approval_status,
        CASE WHEN regexp_full_match(paid_date, '\d{4}-\d\d-\d\d') THEN TRY_CAST(paid_date AS DATE) END AS paid,
        CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d\d-\d\d') THEN TRY_CAST(invoice_date AS DATE) END AS dated,
        DATE '2025-12-31' - CASE WHEN regexp_full_match(due_date, '\d{4}-\d\d-\d\d') THEN TRY_CAST(due_date AS DATE) END AS days
    FROM vendor_invoices
), owed AS (
    SELECT * FROM invoices
    WHERE (paid IS NULL OR paid > DATE '2025-12-31') AND (dated IS NULL OR dated <= DATE '2025-12-31')
        AND approval_status IS DISTINCT FROM 'Rejected'
)
SELECT vendor_id,
    (SELECT min(m.vendor_name) FROM vendor_master m WHERE m.vendor_id = owed.vendor_id) AS vendor_name,
    count(*) AS unpaid_invoice_count,
    coalesce(sum(invoice_amount) FILTER (days <= 0), 0) AS current_amount,
    coalesce(sum(invoice_amount) FILTER (days BETWEEN 1 AND 30), 0) AS days_1_30_amount,
    coalesce(sum(invoice_amount) FILTER (days BETWEEN 31 AND 60), 0) AS days_31_60_amount,
    coalesce(sum(invoice_amount) FILTER (days BETWEEN 61 AND 90), 0) AS days_61_90_amount,
    coalesce(sum(invoice_amount) FILTER (days > 90), 0) AS days_over_90_amount,
    coalesce(sum(invoice_amount) FILTER (days IS NULL), 0) AS undated_amount,
    sum(invoice_amount) AS total_amount
FROM owed GROUP BY vendor_id
