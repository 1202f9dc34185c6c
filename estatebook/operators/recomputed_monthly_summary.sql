-- The stored summary's nineteen figures rebuilt from the facts, for months present in all four.
WITH fin AS (
SELECT
    CAST(month AS DATE) AS month,
    CAST(sum(budget_income) AS DECIMAL(18,2)) AS portfolio_budget_income,
    CAST(sum(actual_income) AS DECIMAL(18,2)) AS portfolio_actual_income,
    CAST(sum(income_variance) AS DECIMAL(18,2)) AS portfolio_income_variance,
    CAST(sum(budget_expenses) AS DECIMAL(18,2)) AS portfolio_budget_expenses,
    CAST(sum(actual_expenses) AS DECIMAL(18,2)) AS portfolio_actual_expenses,
    CAST(sum(expense_variance) AS DECIMAL(18,2)) AS portfolio_expense_variance,
    CAST(sum(net_operating_income) AS DECIMAL(18,2)) AS portfolio_noi,
    CAST(sum(ebitda) AS DECIMAL(18,2)) AS portfolio_ebitda,
    CAST(CAST(sign(sum(occupancy_rate)) * ((2 * abs(CAST(sum(occupancy_rate) * 10000 AS HUGEINT)) + count(occupancy_rate))
        // nullif(2 * count(occupancy_rate), 0)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(9,4)) AS average_occupancy_rate,
    CAST(sum(management_fee) AS DECIMAL(18,2)) AS portfolio_management_fee
FROM monthly_financials
GROUP BY 1
),
ar AS (
SELECT
    CAST(month AS DATE) AS month,
    CAST(sum(billed_rent) AS DECIMAL(18,2)) AS billed_rent,
    CAST(sum(amount_paid) AS DECIMAL(18,2)) AS amount_paid,
    CAST(sum(outstanding_balance) AS DECIMAL(18,2)) AS ar_outstanding_balance,
    CAST(sum(CASE WHEN collection_priority = 'Critical' THEN 1 ELSE 0 END) AS BIGINT) AS critical_ar_count,
    CAST(sum(CASE WHEN collection_priority = 'High' THEN 1 ELSE 0 END) AS BIGINT) AS high_ar_count,
    count(DISTINCT CASE WHEN outstanding_balance > 0 THEN tenant_id END) AS tenants_with_ar_balance
FROM accounts_receivable
GROUP BY 1
),
inv AS (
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
),
wo AS (
WITH f AS (
    SELECT *,
        CASE WHEN regexp_full_match(substr(opened_date, 1, 7) || '-01', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(substr(opened_date, 1, 7) || '-01' AS DATE) END AS m
    FROM work_orders
)
SELECT
    m AS month,
    count(*) AS work_order_count,
    CAST(sum(CASE WHEN status IS NOT NULL AND status <> 'Closed' THEN 1 ELSE 0 END) AS BIGINT) AS active_work_order_count,
    CAST(sum(CASE WHEN lower(overdue_flag) IN ('true', '1', 'yes') THEN 1 ELSE 0 END) AS BIGINT) AS overdue_work_order_count,
    CAST(sum(CASE WHEN priority = 'Critical' THEN 1 ELSE 0 END) AS BIGINT) AS critical_work_order_count,
    CAST(CAST(sign(sum(estimated_cost)) * ((2 * abs(CAST(sum(estimated_cost) * 100 AS HUGEINT)) + count(estimated_cost))
        // nullif(2 * count(estimated_cost), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS average_estimated_work_order_cost
FROM f WHERE m IS NOT NULL
GROUP BY m
)
SELECT fin.month, fin.portfolio_budget_income, fin.portfolio_actual_income, fin.portfolio_budget_expenses,
       fin.portfolio_actual_expenses, fin.portfolio_noi, fin.portfolio_ebitda, fin.average_occupancy_rate AS avg_occupancy,
       fin.portfolio_income_variance AS income_variance, fin.portfolio_expense_variance AS expense_variance,
       ar.ar_outstanding_balance AS total_ar_outstanding, ar.critical_ar_count, ar.high_ar_count,
       inv.invoice_count, inv.invoice_amount, inv.invoice_exception_count, inv.late_invoice_count,
       wo.work_order_count, wo.overdue_work_order_count, wo.average_estimated_work_order_cost AS avg_estimated_cost
FROM fin
JOIN ar ON fin.month = ar.month
JOIN inv ON fin.month = inv.month
JOIN wo ON fin.month = wo.month
