-- Each financial row with the previous row's NOI and EBITDA (by month, then id).
SELECT
    financial_id,
    property_id,
    CAST(month AS DATE) AS month,
    net_operating_income,
    lag(net_operating_income) OVER w AS prior_month_noi,
    net_operating_income - lag(net_operating_income) OVER w AS noi_change,
    ebitda,
    lag(ebitda) OVER w AS prior_month_ebitda,
    ebitda - lag(ebitda) OVER w AS ebitda_change
FROM monthly_financials
WINDOW w AS (PARTITION BY property_id ORDER BY month, financial_id)
