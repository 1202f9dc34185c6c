-- Paid invoices whose late flag disagrees with a valid paid date falling after a valid due date.
WITH v AS (
    SELECT coalesce(lower(late_payment_flag) IN ('true', '1', 'yes'), false) AS flag,
           coalesce(regexp_full_match(paid_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND try_strptime(paid_date, '%Y-%m-%d') > try_strptime(due_date, '%Y-%m-%d'), false) AS late
    FROM vendor_invoices WHERE paid_date IS NOT NULL
)
SELECT 'vendor_invoices' AS area, 'late_payment_flag matches paid_date > due_date' AS "check",
       CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(n AS BIGINT) AS failures,
       CAST(n AS VARCHAR) || ' paid invoices with a wrong late flag' AS detail
FROM (SELECT count(*) FILTER (WHERE flag <> late) AS n FROM v)
