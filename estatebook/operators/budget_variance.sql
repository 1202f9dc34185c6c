-- Per property row in the portfolio's latest month: totals, latest variances, trend and priority.
WITH fin AS (
    SELECT *, CAST(month AS DATE) AS m FROM monthly_financials
), totals AS (
    SELECT
        property_id,
        count(DISTINCT m) AS months_reported,
        sum(budget_income) AS total_budget_income,
        sum(actual_income) AS total_actual_income,
        sum(income_variance) AS total_income_variance,
        sum(budget_expenses) AS total_budget_expenses,
        sum(actual_expenses) AS total_actual_expenses,
        sum(expense_variance) AS total_expense_variance,
        sum(net_operating_income) AS total_noi,
        sum(ebitda) AS total_ebitda,
        CAST(CAST(sign(sum(occupancy_rate)) * ((2 * abs(CAST(sum(occupancy_rate) * 10000 AS HUGEINT)) + count(occupancy_rate))
            // nullif(2 * count(occupancy_rate), 0)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(9,4)) AS average_occupancy_rate
    FROM fin GROUP BY property_id
), trend AS (
    SELECT *,
        lag(net_operating_income) OVER w AS prior_month_noi,
        lag(ebitda) OVER w AS prior_month_ebitda
    FROM fin
    WINDOW w AS (PARTITION BY property_id ORDER BY m, financial_id)
), latest AS (
    SELECT * FROM trend WHERE m = (SELECT max(m) FROM fin)
), j AS (
    SELECT l.*, t.months_reported, t.total_budget_income, t.total_actual_income, t.total_income_variance,
           t.total_budget_expenses, t.total_actual_expenses, t.total_expense_variance, t.total_noi,
           t.total_ebitda, t.average_occupancy_rate,
           p.address AS property_address, p.borough, p.neighborhood, p.asset_type, pm.property_manager_name,
           l.net_operating_income - l.prior_month_noi AS noi_change,
           l.ebitda - l.prior_month_ebitda AS ebitda_change
    FROM latest l
    JOIN totals t ON l.property_id = t.property_id
    JOIN property_base p ON l.property_id = p.property_id
    LEFT JOIN property_managers pm ON p.property_manager_id = pm.property_manager_id
)
SELECT
    property_id, property_address, borough, neighborhood, asset_type, property_manager_name,
    months_reported,
    CAST(total_budget_income AS DECIMAL(18,2)) AS total_budget_income,
    CAST(total_actual_income AS DECIMAL(18,2)) AS total_actual_income,
    CAST(total_income_variance AS DECIMAL(18,2)) AS total_income_variance,
    CASE WHEN total_income_variance < 0 THEN 'Under income budget'
         WHEN total_income_variance > 0 THEN 'Over income budget' ELSE 'On income budget' END AS income_budget_status,
    CAST(total_budget_expenses AS DECIMAL(18,2)) AS total_budget_expenses,
    CAST(total_actual_expenses AS DECIMAL(18,2)) AS total_actual_expenses,
    CAST(total_expense_variance AS DECIMAL(18,2)) AS total_expense_variance,
    CASE WHEN total_expense_variance < 0 THEN 'Under expense budget'
         WHEN total_expense_variance > 0 THEN 'Over expense budget' ELSE 'On expense budget' END AS expense_budget_status,
    CAST(total_noi AS DECIMAL(18,2)) AS total_noi,
    CAST(total_ebitda AS DECIMAL(18,2)) AS total_ebitda,
    average_occupancy_rate,
    m AS latest_month,
    income_variance AS latest_income_variance,
    income_variance_pct AS latest_income_variance_pct,
    expense_variance AS latest_expense_variance,
    expense_variance_pct AS latest_expense_variance_pct,
    net_operating_income AS latest_noi,
    prior_month_noi,
    CAST(noi_change AS DECIMAL(18,2)) AS latest_noi_change,
    CASE WHEN noi_change < 0 THEN 'Declining NOI' WHEN noi_change > 0 THEN 'Improving NOI' ELSE 'Flat NOI' END AS noi_trend_status,
    ebitda AS latest_ebitda,
    prior_month_ebitda,
    CAST(ebitda_change AS DECIMAL(18,2)) AS latest_ebitda_change,
    CASE WHEN ebitda_change < 0 THEN 'Declining EBITDA' WHEN ebitda_change > 0 THEN 'Improving EBITDA' ELSE 'Flat EBITDA' END AS ebitda_trend_status,
    CASE WHEN total_income_variance < 0 OR total_expense_variance > 0 OR noi_change < 0 OR ebitda_change < 0
         THEN 'Management review recommended' ELSE 'Performing within expected range' END AS budget_variance_priority
FROM j
