-- Leasing opportunities per expected lease-start month.
WITH f AS (
    SELECT *,
        CASE WHEN regexp_full_match(substr(expected_lease_start, 1, 7) || '-01', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(substr(expected_lease_start, 1, 7) || '-01' AS DATE) END AS m
    FROM leasing_pipeline
)
SELECT
    m AS month,
    count(*) AS leasing_opportunity_count,
    CAST(sum(expected_monthly_rent) AS DECIMAL(18,2)) AS expected_monthly_rent,
    CAST(sum(weighted_monthly_rent) AS DECIMAL(18,2)) AS weighted_monthly_rent,
    CAST(sum(CASE WHEN stage = 'Closed Won' THEN 1 ELSE 0 END) AS BIGINT) AS closed_won_count,
    CAST(sum(CASE WHEN stage = 'Closed Lost' THEN 1 ELSE 0 END) AS BIGINT) AS closed_lost_count
FROM f WHERE m IS NOT NULL
GROUP BY m
