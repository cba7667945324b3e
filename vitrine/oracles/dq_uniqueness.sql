SELECT * FROM (
SELECT 4::INTEGER AS rule_id, 'Uniqueness' AS rule_type, 'id_social' AS column_name, m::DOUBLE AS metric, coalesce(m > 0.95, false) AS passed FROM (SELECT CASE WHEN sum(n) > 0 THEN count_if(n = 1) / sum(n) END AS m FROM (SELECT "id_social", count(*) AS n FROM social_silver WHERE "id_social" IS NOT NULL GROUP BY "id_social"))
)
