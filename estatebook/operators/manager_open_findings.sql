-- Per manager name: unresolved findings by severity and distinct properties.
SELECT
    m.property_manager_name,
    count(*) AS open_finding_count,
    CAST(sum(CASE WHEN r.severity = 'High' THEN 1 ELSE 0 END) AS BIGINT) AS high_severity_open_count,
    CAST(sum(CASE WHEN r.severity = 'Medium' THEN 1 ELSE 0 END) AS BIGINT) AS medium_severity_open_count,
    CAST(sum(CASE WHEN r.severity = 'Low' THEN 1 ELSE 0 END) AS BIGINT) AS low_severity_open_count,
    count(DISTINCT r.property_id) AS properties_with_open_findings
FROM compliance_reviews r
JOIN property_base p ON r.property_id = p.property_id
LEFT JOIN property_managers m ON p.property_manager_id = m.property_manager_id
WHERE r.status IS NOT NULL AND r.status <> 'Resolved'
GROUP BY m.property_manager_name
