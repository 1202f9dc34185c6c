-- Invoices whose missing-GL flag disagrees with whether gl_code is null.
SELECT 'vendor_invoices' AS area, 'missing_gl_code_flag matches null gl_code' AS "check",
       CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(n AS BIGINT) AS failures,
       CAST(n AS VARCHAR) || ' flags disagree with gl_code' AS detail
FROM (SELECT count(*) FILTER (WHERE coalesce(lower(missing_gl_code_flag) IN ('true', '1', 'yes'), false) <> (gl_code IS NULL)) AS n
      FROM vendor_invoices)
