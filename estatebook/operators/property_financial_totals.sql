-- Per property: distinct months, full-period sums, mean occupancy rounded half up exactly.
SELECT
    property_id,
    count(DISTINCT month) AS months_reported,
    CAST(sum(budget_income) AS DECIMAL(18,2)) AS total_budget_income,
    CAST(sum(actual_income) AS DECIMAL(18,2)) AS total_actual_income,
    CAST(sum(income_variance) AS DECIMAL(18,2)) AS total_income_variance,
    CAST(sum(budget_expenses) AS DECIMAL(18,2)) AS total_budget_expenses,
    CAST(sum(actual_expenses) AS DECIMAL(18,2)) AS total_actual_expenses,
    CAST(sum(expense_variance) AS DECIMAL(18,2)) AS total_expense_variance,
    CAST(sum(net_operating_income) AS DECIMAL(18,2)) AS total_noi,
    CAST(sum(ebitda) AS DECIMAL(18,2)) AS total_ebitda,
    CAST(CAST(sign(sum(occupancy_rate)) * ((2 * abs(CAST(sum(occupancy_rate) * 10000 AS HUGEINT)) + count(occupancy_rate))
        // nullif(2 * count(occupancy_rate), 0)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(9,4)) AS average_occupancy_rate
FROM monthly_financials
GROUP BY property_id
