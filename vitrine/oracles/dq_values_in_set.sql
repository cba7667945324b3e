SELECT * FROM (
SELECT 11::INTEGER AS rule_id, 'ColumnValues' AS rule_type, 'plataforma' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("plataforma"::VARCHAR IN ('X (Twitter)', 'Facebook', 'Instagram', 'TikTok'), false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 16::INTEGER AS rule_id, 'ColumnValues' AS rule_type, 'categoria_produto' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("categoria_produto"::VARCHAR IN ('Eletrodomésticos', 'Eletrônicos'), false)) / count(*) END AS m FROM social_silver)
UNION ALL
SELECT 19::INTEGER AS rule_id, 'ColumnValues' AS rule_type, 'avaliacao' AS column_name, m::DOUBLE AS metric, coalesce(m = 1, false) AS passed FROM (SELECT CASE WHEN count(*) > 0 THEN count_if(coalesce("avaliacao"::VARCHAR IN ('5', '4', '3', '2', '1'), false)) / count(*) END AS m FROM social_silver)
)
