-- Financial rows of the greatest month over all rows.
SELECT financial_id, property_id, CAST(month AS DATE) AS month, income_variance, income_variance_pct,
       expense_variance, expense_variance_pct, net_operating_income, ebitda, occupancy_rate
FROM monthly_financials
WHERE CAST(month AS DATE) = (SELECT max(CAST(month AS DATE)) FROM monthly_financials)
