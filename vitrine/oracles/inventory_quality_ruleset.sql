SELECT rule_id::INTEGER AS rule_id, rule_type, column_name, metric, coalesce(passed, false) AS passed FROM (
SELECT 1 AS rule_id, 'RowCount' AS rule_type, NULL AS column_name, count(*)::DOUBLE AS metric, count(*) > 0 AS passed FROM inventory_silver
UNION ALL SELECT 3, 'Uniqueness', 'id_estoque', count_if(n = 1) / sum(n), count_if(n = 1) / sum(n) > 0.95
    FROM (SELECT count(*) AS n FROM inventory_silver WHERE id_estoque IS NOT NULL GROUP BY id_estoque)
UNION ALL SELECT 2, 'IsComplete', 'id_estoque', avg(coalesce(id_estoque IS NOT NULL, false)::INT), avg(coalesce(id_estoque IS NOT NULL, false)::INT) >= 1 FROM inventory_silver
UNION ALL SELECT 4, 'IsComplete', 'id_produto', avg(coalesce(id_produto IS NOT NULL, false)::INT), avg(coalesce(id_produto IS NOT NULL, false)::INT) >= 1 FROM inventory_silver
UNION ALL SELECT 5, 'IsComplete', 'produto', avg(coalesce(produto IS NOT NULL, false)::INT), avg(coalesce(produto IS NOT NULL, false)::INT) >= 1 FROM inventory_silver
UNION ALL SELECT 6, 'ColumnValues', 'produto', avg(coalesce(produto IN (SELECT Produto FROM produtos), false)::INT), avg(coalesce(produto IN (SELECT Produto FROM produtos), false)::INT) >= 0.95 FROM inventory_silver
UNION ALL SELECT 7, 'IsComplete', 'categoria_produto', avg(coalesce(categoria_produto IS NOT NULL, false)::INT), avg(coalesce(categoria_produto IS NOT NULL, false)::INT) >= 1 FROM inventory_silver
UNION ALL SELECT 8, 'ColumnValues', 'categoria_produto', avg(coalesce(categoria_produto IN ('Eletrodomésticos', 'Eletrônicos'), false)::INT), avg(coalesce(categoria_produto IN ('Eletrodomésticos', 'Eletrônicos'), false)::INT) >= 0.95 FROM inventory_silver
UNION ALL SELECT 9, 'ColumnLength', 'categoria_produto', avg(coalesce(length(categoria_produto) BETWEEN 11 AND 16, false)::INT), avg(coalesce(length(categoria_produto) BETWEEN 11 AND 16, false)::INT) >= 0.95 FROM inventory_silver
UNION ALL SELECT 10, 'IsComplete', 'data', avg(coalesce(data IS NOT NULL, false)::INT), avg(coalesce(data IS NOT NULL, false)::INT) >= 1 FROM inventory_silver
UNION ALL SELECT 11, 'Completeness', 'data', avg(coalesce(data IS NOT NULL, false)::INT), avg(coalesce(data IS NOT NULL, false)::INT) >= 0.95 FROM inventory_silver
UNION ALL SELECT 12, 'ColumnValues', 'quantidade_em_estoque', avg(coalesce(quantidade_em_estoque >= 0, false)::INT), avg(coalesce(quantidade_em_estoque >= 0, false)::INT) >= 1 FROM inventory_silver
UNION ALL SELECT 13, 'ColumnValues', 'quantidade_novos_produtos', avg(coalesce(quantidade_novos_produtos >= 0, false)::INT), avg(coalesce(quantidade_novos_produtos >= 0, false)::INT) >= 1 FROM inventory_silver
UNION ALL SELECT 14, 'ColumnValues', 'quantidade_vendida', avg(coalesce(quantidade_vendida >= 0, false)::INT), avg(coalesce(quantidade_vendida >= 0, false)::INT) >= 1 FROM inventory_silver
)
