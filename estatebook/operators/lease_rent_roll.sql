-- Per property and reporting month: leases in force, occupied square feet, contracted rent.
WITH m AS (
    SELECT DISTINCT try_cast(month AS DATE) AS month FROM monthly_financials
    WHERE regexp_full_match(month, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(month AS DATE) IS NOT NULL
), l AS (
    SELECT property_id, occupied_sqft, monthly_rent,
        CASE WHEN regexp_full_match(lease_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(lease_start_date AS DATE) END AS s,
        CASE WHEN regexp_full_match(lease_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(lease_end_date AS DATE) END AS e
    FROM tenants
)
SELECT l.property_id, m.month, count(*) AS leases_in_force,
       CAST(coalesce(sum(l.occupied_sqft), 0) AS BIGINT) AS occupied_sqft,
       CAST(coalesce(sum(l.monthly_rent), 0) AS DECIMAL(18,2)) AS contracted_monthly_rent
FROM l JOIN m ON l.s <= last_day(m.month) AND l.e >= m.month
WHERE l.s IS NOT NULL AND l.e IS NOT NULL AND l.e >= l.s
GROUP BY l.property_id, m.month
