SELECT * FROM (
SELECT 20::INTEGER AS rule_id, 'ColumnValues' AS rule_type, 'avaliacao' AS column_name, m::DOUBLE AS metric, coalesce(m >= 0.94, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("avaliacao"::VARCHAR IN ('5', '4', '3', '2'), false)) / count(*) END AS m FROM social_silver)
)
