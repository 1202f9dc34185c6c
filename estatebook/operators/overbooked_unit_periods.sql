-- Every lease is laid out day by day; runs of overbooked days are numbered by the gap between day and rank.
WITH leases AS (
  SELECT row_number() OVER () AS lease, property_id, coalesce(unit_count, 1) AS units,
         try_cast(lease_start_date AS DATE) AS first_day, try_cast(lease_end_date AS DATE) AS last_day
  FROM tenants
  WHERE regexp_full_match(lease_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(lease_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), taken AS (
  SELECT lease, property_id, units, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM leases WHERE first_day <= last_day
), sizes AS (
  SELECT property_id, max(total_units) AS total_units FROM property_base GROUP BY property_id
), crowded AS (
  SELECT property_id, day, total_units, sum(units) AS units
  FROM taken JOIN sizes USING (property_id) GROUP BY ALL HAVING sum(units) > total_units
), numbered AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY property_id ORDER BY day) AS INTEGER) AS run FROM crowded
), periods AS (
  SELECT property_id, run, min(day) AS period_start, max(day) AS period_end, any_value(total_units) AS total_units,
         max(units) AS peak_units, sum(units - total_units) AS excess_unit_days
  FROM numbered GROUP BY property_id, run
)
SELECT p.property_id, period_start, period_end, total_units, peak_units, excess_unit_days, count(*) AS lease_count
FROM periods p JOIN leases l ON l.property_id = p.property_id AND first_day <= last_day AND first_day <= period_end AND last_day >= period_start
GROUP BY ALL
