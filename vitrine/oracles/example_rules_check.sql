SELECT 'sales_silver' AS table_name, 'ColumnCount' AS rule_type, NULL AS column_name, 19::DOUBLE AS metric, true AS passed
UNION ALL
SELECT 'sales_silver', 'Completeness', 'id_venda', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("id_venda") / count(*) END::DOUBLE AS m FROM sales_silver)
UNION ALL
SELECT 'sales_silver', 'Completeness', 'data', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("data") / count(*) END::DOUBLE AS m FROM sales_silver)
UNION ALL
SELECT 'sales_silver', 'Completeness', 'horario', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("horario") / count(*) END::DOUBLE AS m FROM sales_silver)
UNION ALL
SELECT 'sales_silver', 'Completeness', 'canal_venda', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("canal_venda") / count(*) END::DOUBLE AS m FROM sales_silver)
UNION ALL
SELECT 'sales_silver', 'Completeness', 'origem_venda', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("origem_venda") / count(*) END::DOUBLE AS m FROM sales_silver)
UNION ALL
SELECT 'sales_silver', 'Completeness', 'id_produto', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("id_produto") / count(*) END::DOUBLE AS m FROM sales_silver)
UNION ALL
SELECT 'sales_silver', 'Completeness', 'produto', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("produto") / count(*) END::DOUBLE AS m FROM sales_silver)
UNION ALL
SELECT 'sales_silver', 'Completeness', 'categoria_produto', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("categoria_produto") / count(*) END::DOUBLE AS m FROM sales_silver)
UNION ALL
SELECT 'sales_silver', 'Completeness', 'preco_unitario', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("preco_unitario") / count(*) END::DOUBLE AS m FROM sales_silver)
UNION ALL
SELECT 'sales_silver', 'Completeness', 'quantidade', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("quantidade") / count(*) END::DOUBLE AS m FROM sales_silver)
UNION ALL
SELECT 'sales_silver', 'Completeness', 'metodo_pagamento', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("metodo_pagamento") / count(*) END::DOUBLE AS m FROM sales_silver)
UNION ALL
SELECT 'sales_silver', 'Completeness', 'id_cliente', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("id_cliente") / count(*) END::DOUBLE AS m FROM sales_silver)
UNION ALL
SELECT 'sales_silver', 'Completeness', 'nome_cliente', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("nome_cliente") / count(*) END::DOUBLE AS m FROM sales_silver)
UNION ALL
SELECT 'sales_silver', 'Completeness', 'genero_cliente', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("genero_cliente") / count(*) END::DOUBLE AS m FROM sales_silver)
UNION ALL
SELECT 'sales_silver', 'Completeness', 'idade_cliente', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("idade_cliente") / count(*) END::DOUBLE AS m FROM sales_silver)
UNION ALL
SELECT 'sales_silver', 'Completeness', 'cidade_cliente', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("cidade_cliente") / count(*) END::DOUBLE AS m FROM sales_silver)
UNION ALL
SELECT 'sales_silver', 'Completeness', 'uf_cliente', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("uf_cliente") / count(*) END::DOUBLE AS m FROM sales_silver)
UNION ALL
SELECT 'sales_silver', 'Completeness', 'regiao_cliente', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("regiao_cliente") / count(*) END::DOUBLE AS m FROM sales_silver)
UNION ALL
SELECT 'sales_silver', 'Completeness', 'avaliacao', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("avaliacao") / count(*) END::DOUBLE AS m FROM sales_silver)
UNION ALL
SELECT 'inventory_silver' AS table_name, 'ColumnCount' AS rule_type, NULL AS column_name, 9::DOUBLE AS metric, false AS passed
UNION ALL
SELECT 'inventory_silver', 'Completeness', 'id_estoque', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("id_estoque") / count(*) END::DOUBLE AS m FROM inventory_silver)
UNION ALL
SELECT 'inventory_silver', 'Completeness', 'id_produto', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("id_produto") / count(*) END::DOUBLE AS m FROM inventory_silver)
UNION ALL
SELECT 'inventory_silver', 'Completeness', 'produto', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("produto") / count(*) END::DOUBLE AS m FROM inventory_silver)
UNION ALL
SELECT 'inventory_silver', 'Completeness', 'categoria_produto', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("categoria_produto") / count(*) END::DOUBLE AS m FROM inventory_silver)
UNION ALL
SELECT 'inventory_silver', 'Completeness', 'data', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("data") / count(*) END::DOUBLE AS m FROM inventory_silver)
UNION ALL
SELECT 'inventory_silver', 'Completeness', 'horario', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("horario") / count(*) END::DOUBLE AS m FROM inventory_silver)
UNION ALL
SELECT 'inventory_silver', 'Completeness', 'quantidade_em_estoque', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("quantidade_em_estoque") / count(*) END::DOUBLE AS m FROM inventory_silver)
UNION ALL
SELECT 'inventory_silver', 'Completeness', 'quantidade_novos_produtos', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("quantidade_novos_produtos") / count(*) END::DOUBLE AS m FROM inventory_silver)
UNION ALL
SELECT 'inventory_silver', 'Completeness', 'quantidade_vendida', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("quantidade_vendida") / count(*) END::DOUBLE AS m FROM inventory_silver)
UNION ALL
SELECT 'social_silver' AS table_name, 'ColumnCount' AS rule_type, NULL AS column_name, 8::DOUBLE AS metric, false AS passed
UNION ALL
SELECT 'social_silver', 'Completeness', 'id_social', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("id_social") / count(*) END::DOUBLE AS m FROM social_silver)
UNION ALL
SELECT 'social_silver', 'Completeness', 'data', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("data") / count(*) END::DOUBLE AS m FROM social_silver)
UNION ALL
SELECT 'social_silver', 'Completeness', 'influencia_autor', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("influencia_autor") / count(*) END::DOUBLE AS m FROM social_silver)
UNION ALL
SELECT 'social_silver', 'Completeness', 'plataforma', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("plataforma") / count(*) END::DOUBLE AS m FROM social_silver)
UNION ALL
SELECT 'social_silver', 'Completeness', 'produto', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("produto") / count(*) END::DOUBLE AS m FROM social_silver)
UNION ALL
SELECT 'social_silver', 'Completeness', 'categoria_produto', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("categoria_produto") / count(*) END::DOUBLE AS m FROM social_silver)
UNION ALL
SELECT 'social_silver', 'Completeness', 'avaliacao', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("avaliacao") / count(*) END::DOUBLE AS m FROM social_silver)
UNION ALL
SELECT 'social_silver', 'Completeness', 'comentario', m, coalesce(m > 0.4 AND m < 0.8, false) FROM (SELECT CASE WHEN count(*) > 0 THEN count("comentario") / count(*) END::DOUBLE AS m FROM social_silver)
