SELECT * FROM (
SELECT 2::INTEGER AS rule_id, 'IsComplete' AS rule_type, 'id_social' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("id_social" IS NOT NULL, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 6::INTEGER AS rule_id, 'IsComplete' AS rule_type, 'data' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("data" IS NOT NULL, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 7::INTEGER AS rule_id, 'IsComplete' AS rule_type, 'influencia_autor' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("influencia_autor" IS NOT NULL, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 10::INTEGER AS rule_id, 'IsComplete' AS rule_type, 'plataforma' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("plataforma" IS NOT NULL, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 13::INTEGER AS rule_id, 'IsComplete' AS rule_type, 'produto' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("produto" IS NOT NULL, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 15::INTEGER AS rule_id, 'IsComplete' AS rule_type, 'categoria_produto' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("categoria_produto" IS NOT NULL, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 18::INTEGER AS rule_id, 'IsComplete' AS rule_type, 'avaliacao' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("avaliacao" IS NOT NULL, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 23::INTEGER AS rule_id, 'IsComplete' AS rule_type, 'comentario' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("comentario" IS NOT NULL, false)) / count(*) END AS m FROM social_silver)
)
