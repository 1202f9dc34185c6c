-- Portfolio financial totals per month.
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
