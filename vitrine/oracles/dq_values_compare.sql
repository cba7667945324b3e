SELECT * FROM (
SELECT 5::INTEGER AS rule_id, 'ColumnValues' AS rule_type, 'id_social' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("id_social" <= 9999, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 22::INTEGER AS rule_id, 'ColumnValues' AS rule_type, 'avaliacao' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("avaliacao" <= 5, false)) / count(*) END AS m FROM social_silver)
)
