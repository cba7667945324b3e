, s AS (SELECT DISTINCT id_venda, id_produto, horario, quantidade FROM sales_silver
       WHERE id_produto IS NOT NULL AND horario IS NOT NULL AND quantidade IS NOT NULL),
r AS (SELECT id_produto, horario, arg_max(quantidade_em_estoque, (id_estoque, quantidade_em_estoque)) AS stock FROM inventory_silver
      WHERE id_produto IS NOT NULL AND horario IS NOT NULL AND quantidade_em_estoque IS NOT NULL GROUP BY id_produto, horario)
SELECT s.id_venda, s.id_produto, s.horario, s.quantidade, r.horario AS reading_time, r.stock,
    (s.quantidade - greatest(r.stock, 0))::BIGINT AS missing_units
FROM s ASOF JOIN r ON s.id_produto = r.id_produto AND s.horario >= r.horario
WHERE s.quantidade > greatest(r.stock, 0)
