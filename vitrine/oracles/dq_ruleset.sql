SELECT * FROM (
SELECT 1::INTEGER AS rule_id, 'RowCount' AS rule_type, NULL AS column_name, m::DOUBLE AS metric, coalesce(m > 5000 AND m < 20000, false) AS passed FROM (SELECT count(*)::DOUBLE AS m FROM social_silver)
UNION ALL
SELECT 2::INTEGER AS rule_id, 'IsComplete' AS rule_type, 'id_social' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("id_social" IS NOT NULL, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 3::INTEGER AS rule_id, 'StandardDeviation' AS rule_type, 'id_social' AS column_name, m::DOUBLE AS metric, coalesce(m > 2742.41 AND m < 3031.09, false) AS passed FROM (SELECT stddev_pop("id_social") AS m FROM social_silver)
UNION ALL
SELECT 4::INTEGER AS rule_id, 'Uniqueness' AS rule_type, 'id_social' AS column_name, m::DOUBLE AS metric, coalesce(m > 0.95, false) AS passed FROM (SELECT CASE WHEN sum(n) > 0 THEN count_if(n = 1) / sum(n) END AS m FROM (SELECT "id_social", count(*) AS n FROM social_silver WHERE "id_social" IS NOT NULL GROUP BY "id_social"))
UNION ALL
SELECT 5::INTEGER AS rule_id, 'ColumnValues' AS rule_type, 'id_social' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("id_social" <= 9999, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 6::INTEGER AS rule_id, 'IsComplete' AS rule_type, 'data' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("data" IS NOT NULL, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 7::INTEGER AS rule_id, 'IsComplete' AS rule_type, 'influencia_autor' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("influencia_autor" IS NOT NULL, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 8::INTEGER AS rule_id, 'StandardDeviation' AS rule_type, 'influencia_autor' AS column_name, m::DOUBLE AS metric, coalesce(m > 27434.07 AND m < 30321.87, false) AS passed FROM (SELECT stddev_pop("influencia_autor") AS m FROM social_silver)
UNION ALL
SELECT 9::INTEGER AS rule_id, 'ColumnValues' AS rule_type, 'influencia_autor' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("influencia_autor" > 124 AND "influencia_autor" < 100001, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 10::INTEGER AS rule_id, 'IsComplete' AS rule_type, 'plataforma' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("plataforma" IS NOT NULL, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 11::INTEGER AS rule_id, 'ColumnValues' AS rule_type, 'plataforma' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("plataforma"::VARCHAR IN ('X (Twitter)', 'Facebook', 'Instagram', 'TikTok'), false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 12::INTEGER AS rule_id, 'ColumnLength' AS rule_type, 'plataforma' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce(length("plataforma") > 5 AND length("plataforma") < 12, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 13::INTEGER AS rule_id, 'IsComplete' AS rule_type, 'produto' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("produto" IS NOT NULL, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 14::INTEGER AS rule_id, 'ColumnLength' AS rule_type, 'produto' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce(length("produto") > 5 AND length("produto") < 23, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 15::INTEGER AS rule_id, 'IsComplete' AS rule_type, 'categoria_produto' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("categoria_produto" IS NOT NULL, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 16::INTEGER AS rule_id, 'ColumnValues' AS rule_type, 'categoria_produto' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("categoria_produto"::VARCHAR IN ('Eletrodomésticos', 'Eletrônicos'), false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 17::INTEGER AS rule_id, 'ColumnLength' AS rule_type, 'categoria_produto' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce(length("categoria_produto") > 10 AND length("categoria_produto") < 17, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 18::INTEGER AS rule_id, 'IsComplete' AS rule_type, 'avaliacao' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("avaliacao" IS NOT NULL, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 19::INTEGER AS rule_id, 'ColumnValues' AS rule_type, 'avaliacao' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("avaliacao"::VARCHAR IN ('5', '4', '3', '2', '1'), false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 20::INTEGER AS rule_id, 'ColumnValues' AS rule_type, 'avaliacao' AS column_name, m::DOUBLE AS metric, coalesce(m >= 0.94, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("avaliacao"::VARCHAR IN ('5', '4', '3', '2'), false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 21::INTEGER AS rule_id, 'StandardDeviation' AS rule_type, 'avaliacao' AS column_name, m::DOUBLE AS metric, coalesce(m > 1.13 AND m < 1.24, false) AS passed FROM (SELECT stddev_pop("avaliacao") AS m FROM social_silver)
UNION ALL
SELECT 22::INTEGER AS rule_id, 'ColumnValues' AS rule_type, 'avaliacao' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("avaliacao" <= 5, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 23::INTEGER AS rule_id, 'IsComplete' AS rule_type, 'comentario' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("comentario" IS NOT NULL, false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 24::INTEGER AS rule_id, 'ColumnLength' AS rule_type, 'comentario' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce(length("comentario") > 37 AND length("comentario") < 81, false)) / count(*) END AS m FROM social_silver)
)
