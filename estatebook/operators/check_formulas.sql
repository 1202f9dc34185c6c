-- Stored derived money columns against their formulas: off by more than 0.02, or exactly one side null.
WITH f AS (
    SELECT 'monthly_financials' AS area, 'income_variance = actual_income - budget_income' AS "check",
           count(*) FILTER (WHERE NOT coalesce(abs(income_variance - (actual_income - budget_income)) <= 0.02,
                                               income_variance IS NULL AND (actual_income - budget_income) IS NULL)) AS n
    FROM monthly_financials
    UNION ALL SELECT 'monthly_financials', 'expense_variance = actual_expenses - budget_expenses',
           count(*) FILTER (WHERE NOT coalesce(abs(expense_variance - (actual_expenses - budget_expenses)) <= 0.02,
                                               expense_variance IS NULL AND (actual_expenses - budget_expenses) IS NULL))
    FROM monthly_financials
    UNION ALL SELECT 'monthly_financials', 'net_operating_income = actual_income - actual_expenses',
           count(*) FILTER (WHERE NOT coalesce(abs(net_operating_income - (actual_income - actual_expenses)) <= 0.02,
                                               net_operating_income IS NULL AND (actual_income - actual_expenses) IS NULL))
    FROM monthly_financials
    UNION ALL SELECT 'monthly_financials', 'ebitda = net_operating_income - management_fee',
           count(*) FILTER (WHERE NOT coalesce(abs(ebitda - (net_operating_income - management_fee)) <= 0.02,
                                               ebitda IS NULL AND (net_operating_income - management_fee) IS NULL))
    FROM monthly_financials
    UNION ALL SELECT 'accounts_receivable', 'outstanding_balance = billed_rent - amount_paid',
           count(*) FILTER (WHERE NOT coalesce(abs(outstanding_balance - (billed_rent - amount_paid)) <= 0.02,
                                               outstanding_balance IS NULL AND (billed_rent - amount_paid) IS NULL))
    FROM accounts_receivable
    UNION ALL SELECT 'leasing_pipeline', 'weighted_monthly_rent = expected_monthly_rent * probability',
           count(*) FILTER (WHERE NOT coalesce(abs(weighted_monthly_rent - (expected_monthly_rent * probability)) <= 0.02,
                                               weighted_monthly_rent IS NULL AND (expected_monthly_rent * probability) IS NULL))
    FROM leasing_pipeline
)
SELECT area, "check", CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(n AS BIGINT) AS failures,
       CAST(n AS VARCHAR) || ' rows off by more than 0.02' AS detail
FROM f
