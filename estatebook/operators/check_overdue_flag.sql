-- Closed orders whose overdue flag disagrees with days_to_close exceeding sla_days.
SELECT 'work_orders' AS area, 'overdue_flag matches days_to_close > sla_days' AS "check",
       CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(n AS BIGINT) AS failures,
       CAST(n AS VARCHAR) || ' closed orders with a wrong overdue flag' AS detail
FROM (SELECT count(*) FILTER (WHERE coalesce(lower(overdue_flag) IN ('true', '1', 'yes'), false)
                                    <> coalesce(days_to_close > sla_days, false)) AS n
      FROM work_orders WHERE status = 'Closed')
