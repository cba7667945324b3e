SELECT * FROM (
SELECT 9::INTEGER AS rule_id, 'ColumnValues' AS rule_type, 'influencia_autor' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("influencia_autor" > 124 AND "influencia_autor" < 100001, false)) / count(*) END AS m FROM social_silver)
)
