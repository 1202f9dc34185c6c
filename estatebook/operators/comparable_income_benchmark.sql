-- Per property: income, expense and NOI per square foot against comparables of its class,
-- from its own neighborhood when it has any there, else from the whole class.
WITH usable AS (
    SELECT * FROM raw_comparables
    WHERE gross_sqft > 0 AND estimated_gross_income IS NOT NULL AND net_operating_income IS NOT NULL
      AND building_classification IS NOT NULL
), loc AS (
    SELECT building_classification, lower(trim(neighborhood)) AS area, count(*) AS n, sum(gross_sqft) AS sq,
           sum(estimated_gross_income) AS inc, sum(CASE WHEN estimated_expense IS NOT NULL THEN gross_sqft END) AS esq,
           sum(estimated_expense) AS exp, sum(net_operating_income) AS noi
    FROM usable WHERE neighborhood IS NOT NULL GROUP BY 1, 2
), cls AS (
    SELECT building_classification, count(*) AS n, sum(gross_sqft) AS sq,
           sum(estimated_gross_income) AS inc, sum(CASE WHEN estimated_expense IS NOT NULL THEN gross_sqft END) AS esq,
           sum(estimated_expense) AS exp, sum(net_operating_income) AS noi
    FROM usable GROUP BY 1
), picked AS (
    SELECT p.property_id, p.address AS property_address, p.building_classification, p.neighborhood,
           pm.property_manager_name,
           CASE WHEN l.n IS NOT NULL THEN 'neighborhood' WHEN c.n IS NOT NULL THEN 'building class' END AS benchmark_level,
           CASE WHEN l.n IS NOT NULL THEN l.n ELSE c.n END AS n,
           CASE WHEN l.n IS NOT NULL THEN l.sq ELSE c.sq END AS sq,
           CASE WHEN l.n IS NOT NULL THEN l.inc ELSE c.inc END AS inc,
           CASE WHEN l.n IS NOT NULL THEN l.esq ELSE c.esq END AS esq,
           CASE WHEN l.n IS NOT NULL THEN l.exp ELSE c.exp END AS exp,
           CASE WHEN l.n IS NOT NULL THEN l.noi ELSE c.noi END AS noi,
           CASE WHEN p.gross_sqft > 0 THEN p.gross_sqft END AS psq,
           p.base_estimated_gross_income AS pinc, p.base_estimated_expense AS pexp, p.base_net_operating_income AS pnoi
    FROM property_base p
    LEFT JOIN property_managers pm ON p.property_manager_id = pm.property_manager_id
    LEFT JOIN loc l ON p.building_classification = l.building_classification AND lower(trim(p.neighborhood)) = l.area
    LEFT JOIN cls c ON p.building_classification = c.building_classification
), ints AS (
    -- Money in whole cents; per-square-foot values to cents and the gap to tenths of a percent,
    -- each rounded half away from zero from exact integers.
    SELECT *,
        CAST(pinc * 100 AS HUGEINT) AS pinc_c, CAST(pexp * 100 AS HUGEINT) AS pexp_c, CAST(pnoi * 100 AS HUGEINT) AS pnoi_c,
        CAST(inc * 100 AS HUGEINT) AS inc_c, CAST(exp * 100 AS HUGEINT) AS exp_c, CAST(noi * 100 AS HUGEINT) AS noi_c
    FROM picked
)
SELECT property_id, property_address, building_classification, neighborhood, property_manager_name, benchmark_level,
       CAST(n AS BIGINT) AS comparable_count,
       CAST(sign(pinc_c) * ((2 * abs(pinc_c) + psq) // (2 * psq)) / 100 AS DECIMAL(18,2)) AS income_per_sqft,
       CAST(sign(inc_c) * ((2 * abs(inc_c) + sq) // (2 * sq)) / 100 AS DECIMAL(18,2)) AS comparable_income_per_sqft,
       CAST(sign(pexp_c) * ((2 * abs(pexp_c) + psq) // (2 * psq)) / 100 AS DECIMAL(18,2)) AS expense_per_sqft,
       CAST(sign(exp_c) * ((2 * abs(exp_c) + esq) // (2 * esq)) / 100 AS DECIMAL(18,2)) AS comparable_expense_per_sqft,
       CAST(sign(pnoi_c) * ((2 * abs(pnoi_c) + psq) // (2 * psq)) / 100 AS DECIMAL(18,2)) AS noi_per_sqft,
       CAST(sign(noi_c) * ((2 * abs(noi_c) + sq) // (2 * sq)) / 100 AS DECIMAL(18,2)) AS comparable_noi_per_sqft,
       CASE WHEN noi_c > 0 THEN
           CAST(sign(pnoi_c * sq - noi_c * psq)
                * ((2 * 1000 * abs(pnoi_c * sq - noi_c * psq) + noi_c * psq) // (2 * noi_c * psq)) / 10 AS DECIMAL(18,1))
       END AS noi_per_sqft_gap_pct
FROM ints
