, sale AS (SELECT DISTINCT ON (id_venda) * FROM sales_silver),
states AS (
    SELECT id_cliente, uf_cliente FROM sale WHERE id_cliente IS NOT NULL AND uf_cliente IS NOT NULL GROUP BY id_cliente, uf_cliente
    QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY count(*) DESC, uf_cliente) = 1)
SELECT s.id_venda, s.data, p.ID_produto AS id_produto, p.Categoria_produto AS categoria_produto, s.id_cliente, c.uf_cliente,
    s.quantidade, s.preco_unitario
FROM sale s LEFT JOIN produtos p ON s.id_produto = p.ID_produto LEFT JOIN states c ON s.id_cliente = c.id_cliente
