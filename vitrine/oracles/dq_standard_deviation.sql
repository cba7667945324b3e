SELECT * FROM (
SELECT 3::INTEGER AS rule_id, 'StandardDeviation' AS rule_type, 'id_social' AS column_name, m::DOUBLE AS metric, coalesce(m > 2742.41 AND m < 3031.09, false) AS passed FROM (SELECT stddev_pop("id_social") AS m FROM social_silver)
UNION ALL
SELECT 8::INTEGER AS rule_id, 'StandardDeviation' AS rule_type, 'influencia_autor' AS column_name, m::DOUBLE AS metric, coalesce(m > 27434.07 AND m < 30321.87, false) AS passed FROM (SELECT stddev_pop("influencia_autor") AS m FROM social_silver)
UNION ALL
SELECT 21::INTEGER AS rule_id, 'StandardDeviation' AS rule_type, 'avaliacao' AS column_name, m::DOUBLE AS metric, coalesce(m > 1.13 AND m < 1.24, false) AS passed FROM (SELECT stddev_pop("avaliacao") AS m FROM social_silver)
)
