WITH facts AS (
  SELECT CAST(month AS DATE) AS month, unnest(['income_variance', 'expense_variance']) AS measure,
         unnest([coalesce(income_variance, 0), coalesce(expense_variance, 0)]) AS variance, known_id, borough, asset_type, property_manager_id
  FROM monthly_financials f LEFT JOIN (SELECT DISTINCT property_id, property_id AS known_id, borough, asset_type, property_manager_id FROM property_base) p USING (property_id)
), cells AS (
  SELECT month, measure, 'borough' AS dimension, borough AS group_value, variance FROM facts
  UNION ALL SELECT month, measure, 'asset_type', asset_type, variance FROM facts
  UNION ALL SELECT month, measure, 'property_manager_id', property_manager_id, variance FROM facts
  UNION ALL SELECT month, measure, 'property_id', known_id, variance FROM facts
), groups AS (
  SELECT month, measure, dimension, group_value, sum(variance) AS group_variance FROM cells GROUP BY ALL
), ranked AS (
  SELECT *, sum(group_variance) OVER (PARTITION BY month, measure, dimension) AS total FROM groups
), running AS (
  SELECT *, sum(group_variance) OVER w AS explained, row_number() OVER w AS driver_rank
  FROM ranked WHERE total != 0
  WINDOW w AS (PARTITION BY month, measure, dimension ORDER BY group_variance * sign(total) DESC, group_value NULLS LAST ROWS UNBOUNDED PRECEDING)
)
SELECT month, measure, dimension, group_value, group_variance, driver_rank,
       floor(explained / total * 10000 + 0.5) / 10000 AS explained_share,
       '$' || CASE WHEN group_variance < 0 THEN '-' ELSE '' END || CASE
         WHEN abs(group_variance) >= 1000000 THEN format('{:,.1f}M', CAST(abs(group_variance) AS DOUBLE) / 1000000)
         WHEN abs(group_variance) >= 1000 THEN format('{:,.0f}K', CAST(abs(group_variance) AS DOUBLE) / 1000)
         ELSE format('{:,.0f}', CAST(abs(group_variance) AS DOUBLE)) END AS variance_label
FROM running
WHERE abs(explained - group_variance) < 0.8 * abs(total) AND (explained - group_variance) * sign(total) >= 0
