-- Monthly financial and receivable KPIs per client account.
WITH fin AS (
    SELECT p.client_account_id, CAST(f.month AS DATE) AS month,
        CAST(sum(f.budget_income) AS DECIMAL(18,2)) AS portfolio_budget_income,
        CAST(sum(f.actual_income) AS DECIMAL(18,2)) AS portfolio_actual_income,
        CAST(sum(f.income_variance) AS DECIMAL(18,2)) AS portfolio_income_variance,
        CAST(sum(f.budget_expenses) AS DECIMAL(18,2)) AS portfolio_budget_expenses,
        CAST(sum(f.actual_expenses) AS DECIMAL(18,2)) AS portfolio_actual_expenses,
        CAST(sum(f.expense_variance) AS DECIMAL(18,2)) AS portfolio_expense_variance,
        CAST(sum(f.net_operating_income) AS DECIMAL(18,2)) AS portfolio_noi,
        CAST(sum(f.ebitda) AS DECIMAL(18,2)) AS portfolio_ebitda,
        CAST(sum(f.management_fee) AS DECIMAL(18,2)) AS portfolio_management_fee,
        CAST(CAST(sign(sum(f.occupancy_rate)) * ((2 * abs(CAST(sum(f.occupancy_rate) * 10000 AS HUGEINT)) + count(f.occupancy_rate))
            // nullif(2 * count(f.occupancy_rate), 0)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(9,4)) AS average_occupancy_rate
    FROM monthly_financials f JOIN property_base p ON f.property_id = p.property_id
    GROUP BY ALL
), ar AS (
    SELECT p.client_account_id, CAST(a.month AS DATE) AS month,
        CAST(sum(a.outstanding_balance) AS DECIMAL(18,2)) AS ar_outstanding_balance,
        CAST(sum(CASE WHEN a.collection_priority = 'Critical' THEN 1 ELSE 0 END) AS BIGINT) AS critical_ar_count,
        count(DISTINCT CASE WHEN a.outstanding_balance > 0 THEN a.tenant_id END) AS tenants_with_ar_balance
    FROM accounts_receivable a JOIN property_base p ON a.property_id = p.property_id
    GROUP BY ALL
)
SELECT fin.*, ar.ar_outstanding_balance, ar.critical_ar_count, ar.tenants_with_ar_balance
FROM fin LEFT JOIN ar ON fin.client_account_id = ar.client_account_id AND fin.month = ar.month
