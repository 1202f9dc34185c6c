-- Per monthly table: months observed outside January..December 2025 plus expected months never observed.
WITH expected AS (
    SELECT strftime(make_date(2025, m, 1), '%Y-%m') AS ym FROM range(1, 13) t(m)
), raw AS (
    SELECT 'monthly_financials' AS area, month FROM monthly_financials
    UNION ALL SELECT 'accounts_receivable', month FROM accounts_receivable
    UNION ALL SELECT 'compliance_reviews', month FROM compliance_reviews
    UNION ALL SELECT 'monthly_summary_inputs', month FROM monthly_summary_inputs
), seen AS (
    SELECT DISTINCT area, substr(month, 1, 7) AS ym FROM raw
    WHERE regexp_full_match(substr(month, 1, 7), '[0-9]{4}-[0-9]{2}')
      AND try_strptime(substr(month, 1, 7) || '-01', '%Y-%m-%d') IS NOT NULL
), areas AS (
    SELECT * FROM (VALUES ('monthly_financials'), ('accounts_receivable'), ('compliance_reviews'), ('monthly_summary_inputs')) v(area)
), counts AS (
    SELECT a.area,
           (SELECT count(*) FROM seen s WHERE s.area = a.area AND s.ym NOT IN (SELECT ym FROM expected)) AS extra,
           (SELECT count(*) FROM expected e WHERE e.ym NOT IN (SELECT ym FROM seen s WHERE s.area = a.area)) AS missing
    FROM areas a
)
SELECT area, '2025 month coverage' AS "check", CASE WHEN extra + missing = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(extra + missing AS BIGINT) AS failures,
       CAST(extra AS VARCHAR) || ' unexpected months, ' || CAST(missing AS VARCHAR) || ' expected months missing' AS detail
FROM counts
