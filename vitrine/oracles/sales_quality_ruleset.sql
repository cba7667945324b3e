SELECT rule_id::INTEGER AS rule_id, rule_type, column_name, metric, coalesce(passed, false) AS passed FROM (
SELECT 1 AS rule_id, 'RowCount' AS rule_type, NULL AS column_name, count(*)::DOUBLE AS metric, count(*) > 0 AS passed FROM sales_silver
UNION ALL SELECT 3, 'Uniqueness', 'id_venda', count_if(n = 1) / sum(n), count_if(n = 1) / sum(n) > 0.95
    FROM (SELECT count(*) AS n FROM sales_silver WHERE id_venda IS NOT NULL GROUP BY id_venda)
UNION ALL SELECT 2, 'IsComplete', 'id_venda', avg(coalesce(id_venda IS NOT NULL, false)::INT), avg(coalesce(id_venda IS NOT NULL, false)::INT) >= 1 FROM sales_silver
UNION ALL SELECT 4, 'IsComplete', 'data', avg(coalesce(data IS NOT NULL, false)::INT), avg(coalesce(data IS NOT NULL, false)::INT) >= 1 FROM sales_silver
UNION ALL SELECT 5, 'IsComplete', 'id_produto', avg(coalesce(id_produto IS NOT NULL, false)::INT), avg(coalesce(id_produto IS NOT NULL, false)::INT) >= 1 FROM sales_silver
UNION ALL SELECT 6, 'IsComplete', 'id_cliente', avg(coalesce(id_cliente IS NOT NULL, false)::INT), avg(coalesce(id_cliente IS NOT NULL, false)::INT) >= 1 FROM sales_silver
UNION ALL SELECT 7, 'ColumnValues', 'produto', avg(coalesce(produto IN (SELECT Produto FROM produtos), false)::INT), avg(coalesce(produto IN (SELECT Produto FROM produtos), false)::INT) >= 0.95 FROM sales_silver
UNION ALL SELECT 8, 'ColumnValues', 'categoria_produto', avg(coalesce(categoria_produto IN ('Eletrodomésticos', 'Eletrônicos'), false)::INT), avg(coalesce(categoria_produto IN ('Eletrodomésticos', 'Eletrônicos'), false)::INT) >= 0.95 FROM sales_silver
UNION ALL SELECT 9, 'ColumnValues', 'preco_unitario', avg(coalesce(preco_unitario > 0, false)::INT), avg(coalesce(preco_unitario > 0, false)::INT) >= 1 FROM sales_silver
UNION ALL SELECT 10, 'ColumnValues', 'quantidade', avg(coalesce(quantidade > 0, false)::INT), avg(coalesce(quantidade > 0, false)::INT) >= 1 FROM sales_silver
UNION ALL SELECT 11, 'IsComplete', 'uf_cliente', avg(coalesce(uf_cliente IS NOT NULL, false)::INT), avg(coalesce(uf_cliente IS NOT NULL, false)::INT) >= 1 FROM sales_silver
UNION ALL SELECT 12, 'Completeness', 'uf_cliente', avg(coalesce(uf_cliente IS NOT NULL, false)::INT), avg(coalesce(uf_cliente IS NOT NULL, false)::INT) >= 0.95 FROM sales_silver
UNION ALL SELECT 13, 'ColumnValues', 'regiao_cliente', avg(coalesce(regiao_cliente IN (SELECT Regiao FROM estados), false)::INT), avg(coalesce(regiao_cliente IN (SELECT Regiao FROM estados), false)::INT) >= 0.95 FROM sales_silver
UNION ALL SELECT 14, 'ColumnValues', 'avaliacao', avg(coalesce(avaliacao BETWEEN 1 AND 5, false)::INT), avg(coalesce(avaliacao BETWEEN 1 AND 5, false)::INT) >= 1 FROM sales_silver
UNION ALL SELECT 15, 'ColumnValues', 'avaliacao', avg(coalesce(avaliacao BETWEEN 2 AND 5, false)::INT), avg(coalesce(avaliacao BETWEEN 2 AND 5, false)::INT) >= 0.94 FROM sales_silver
UNION ALL SELECT 16, 'StandardDeviation', 'avaliacao', stddev_pop(avaliacao), stddev_pop(avaliacao) > 1.13 AND stddev_pop(avaliacao) < 1.24 FROM sales_silver
)
