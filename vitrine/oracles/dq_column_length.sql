SELECT * FROM (
SELECT 12::INTEGER AS rule_id, 'ColumnLength' AS rule_type, 'plataforma' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce(length("plataforma") > 5 AND length("plataforma") < 12, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 14::INTEGER AS rule_id, 'ColumnLength' AS rule_type, 'produto' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce(length("produto") > 5 AND length("produto") < 23, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 17::INTEGER AS rule_id, 'ColumnLength' AS rule_type, 'categoria_produto' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce(length("categoria_produto") > 10 AND length("categoria_produto") < 17, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 24::INTEGER AS rule_id, 'ColumnLength' AS rule_type, 'comentario' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce(length("comentario") > 37 AND length("comentario") < 81, false)) / count(*) END AS m FROM social_silver)
)
