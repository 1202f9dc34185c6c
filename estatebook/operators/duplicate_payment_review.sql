WITH invoices AS (SELECT DISTINCT ON (invoice_id) * FROM vendor_invoices),
repeated AS (
    SELECT vendor_id, invoice_number, invoice_amount, list(invoice_id ORDER BY invoice_id) AS invoice_ids,
        count(*) AS invoice_count, count(paid_date) AS paid_count,
        count(*) FILTER (lower(potential_duplicate_invoice_flag) IN ('true', '1', 'yes')) AS flagged_count
    FROM invoices GROUP BY ALL HAVING count(*) > 1
)
SELECT *,
    CASE WHEN paid_count > 1 THEN invoice_amount * (paid_count - 1) ELSE 0 END AS overpaid_amount,
    invoice_amount * (invoice_count - paid_count - CASE WHEN paid_count = 0 THEN 1 ELSE 0 END) AS preventable_amount
FROM repeated
