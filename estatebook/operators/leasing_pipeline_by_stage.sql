-- Per stage: opportunities, rents, and rows off the stage probability or off rent times probability.
WITH s(stage, p) AS (
    VALUES ('Lead', 0.1), ('Tour Scheduled', 0.2), ('Proposal', 0.35), ('Negotiation', 0.55),
           ('Final Review', 0.75), ('Closed Won', 1.0), ('Closed Lost', 0.0)
)
SELECT l.stage,
       count(*) AS opportunity_count,
       CAST(sum(l.expected_monthly_rent) AS DECIMAL(18,2)) AS expected_monthly_rent,
       CAST(sum(l.weighted_monthly_rent) AS DECIMAL(18,2)) AS weighted_monthly_rent,
       CAST(sum(CASE WHEN s.p IS NULL OR l.probability IS NULL OR l.probability <> s.p THEN 1 ELSE 0 END) AS BIGINT) AS probability_off_stage_count,
       CAST(sum(CASE WHEN coalesce(abs(l.weighted_monthly_rent - l.expected_monthly_rent * l.probability) <= 0.02,
                                   l.weighted_monthly_rent IS NULL AND (l.expected_monthly_rent * l.probability) IS NULL)
                THEN 0 ELSE 1 END) AS BIGINT) AS weighted_rent_mismatch_count
FROM leasing_pipeline l LEFT JOIN s ON l.stage = s.stage
GROUP BY l.stage
