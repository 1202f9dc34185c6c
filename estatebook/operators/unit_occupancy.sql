-- Per property and financial month: leased units of the leases in force against total units,
-- beside the mean occupancy the financial rows report (both to four places, half up).
WITH fin AS (
    SELECT property_id, CAST(try_strptime(month, '%Y-%m-%d') AS DATE) AS month, occupancy_rate
    FROM monthly_financials WHERE regexp_full_match(month, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(month, '%Y-%m-%d') IS NOT NULL
), m AS (
    SELECT DISTINCT month FROM fin
), l AS (
    SELECT property_id, unit_count,
        CASE WHEN regexp_full_match(lease_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(lease_start_date AS DATE) END AS s,
        CASE WHEN regexp_full_match(lease_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(lease_end_date AS DATE) END AS e
    FROM tenants
), leased AS (
    SELECT l.property_id, m.month, count(*) AS leases_in_force, coalesce(sum(l.unit_count), 0) AS leased_units
    FROM l JOIN m ON l.s <= last_day(m.month) AND l.e >= m.month
    WHERE l.s IS NOT NULL AND l.e IS NOT NULL AND l.e >= l.s
    GROUP BY 1, 2
), spine AS (
    SELECT property_id, month, CAST(sum(occupancy_rate) * 10000 AS HUGEINT) AS occ_e4, count(occupancy_rate) AS occ_n
    FROM fin GROUP BY 1, 2
), r AS (
    SELECT s.property_id, s.month, p.total_units,
           coalesce(ld.leases_in_force, 0) AS leases_in_force, coalesce(ld.leased_units, 0) AS leased_units,
           CASE WHEN p.total_units > 0 THEN
               CAST(((2 * 10000 * coalesce(ld.leased_units, 0) + p.total_units) // (2 * p.total_units)) / 10000 AS DECIMAL(9,4)) END AS unit_rate,
           CASE WHEN s.occ_n > 0 THEN
               CAST(sign(s.occ_e4) * ((2 * abs(s.occ_e4) + s.occ_n) // (2 * s.occ_n)) / 10000 AS DECIMAL(9,4)) END AS reported
    FROM spine s
    LEFT JOIN leased ld ON s.property_id = ld.property_id AND s.month = ld.month
    LEFT JOIN property_base p ON s.property_id = p.property_id
)
SELECT property_id, month, CAST(total_units AS BIGINT) AS total_units, CAST(leases_in_force AS BIGINT) AS leases_in_force,
       CAST(leased_units AS BIGINT) AS leased_units, CAST(total_units - leased_units AS BIGINT) AS vacant_units,
       unit_rate AS unit_occupancy_rate, reported AS reported_occupancy_rate,
       CAST(unit_rate - reported AS DECIMAL(9,4)) AS occupancy_gap
FROM r
