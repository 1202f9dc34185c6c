-- Closed orders without a closing date plus other orders (null status included) with one.
SELECT 'work_orders' AS area, 'closed_date aligns to work order status' AS "check",
       CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(n AS BIGINT) AS failures,
       CAST(n AS VARCHAR) || ' orders with a misplaced closing date' AS detail
FROM (SELECT count(*) FILTER (WHERE (status IS NOT DISTINCT FROM 'Closed' AND closed_date IS NULL)
                                 OR (status IS DISTINCT FROM 'Closed' AND closed_date IS NOT NULL)) AS n
      FROM work_orders)
