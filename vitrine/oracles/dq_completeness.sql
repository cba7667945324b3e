SELECT 1::INTEGER AS rule_id, 'Completeness' AS rule_type, 'id_social' AS column_name, m AS metric, coalesce(m > 0.4 AND m < 0.8, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count("id_social") / count(*) END::DOUBLE AS m FROM social_silver)
UNION ALL
SELECT 2::INTEGER AS rule_id, 'Completeness' AS rule_type, 'data' AS column_name, m AS metric, coalesce(m > 0.4 AND m < 0.8, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count("data") / count(*) END::DOUBLE AS m FROM social_silver)
UNION ALL
SELECT 3::INTEGER AS rule_id, 'Completeness' AS rule_type, 'influencia_autor' AS column_name, m AS metric, coalesce(m > 0.4 AND m < 0.8, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count("influencia_autor") / count(*) END::DOUBLE AS m FROM social_silver)
UNION ALL
SELECT 4::INTEGER AS rule_id, 'Completeness' AS rule_type, 'plataforma' AS column_name, m AS metric, coalesce(m > 0.4 AND m < 0.8, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count("plataforma") / count(*) END::DOUBLE AS m FROM social_silver)
UNION ALL
SELECT 5::INTEGER AS rule_id, 'Completeness' AS rule_type, 'produto' AS column_name, m AS metric, coalesce(m > 0.4 AND m < 0.8, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count("produto") / count(*) END::DOUBLE AS m FROM social_silver)
UNION ALL
SELECT 6::INTEGER AS rule_id, 'Completeness' AS rule_type, 'categoria_produto' AS column_name, m AS metric, coalesce(m > 0.4 AND m < 0.8, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count("categoria_produto") / count(*) END::DOUBLE AS m FROM social_silver)
UNION ALL
SELECT 7::INTEGER AS rule_id, 'Completeness' AS rule_type, 'avaliacao' AS column_name, m AS metric, coalesce(m > 0.4 AND m < 0.8, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count("avaliacao") / count(*) END::DOUBLE AS m FROM social_silver)
UNION ALL
SELECT 8::INTEGER AS rule_id, 'Completeness' AS rule_type, 'comentario' AS column_name, m AS metric, coalesce(m > 0.4 AND m < 0.8, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count("comentario") / count(*) END::DOUBLE AS m FROM social_silver)
