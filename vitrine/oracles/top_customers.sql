, s AS (SELECT DISTINCT * FROM sales_silver),
g AS (SELECT id_cliente, count(*) AS sales_count, sum(preco_unitario * quantidade) AS revenue
      FROM s WHERE id_cliente IS NOT NULL GROUP BY id_cliente HAVING sum(preco_unitario * quantidade) IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, id_cliente) AS rank FROM g),
nm AS (SELECT id_cliente, nome_cliente, row_number() OVER (PARTITION BY id_cliente ORDER BY count(*) DESC, nome_cliente) AS k
       FROM s WHERE nome_cliente IS NOT NULL GROUP BY id_cliente, nome_cliente),
uf AS (SELECT id_cliente, uf_cliente, row_number() OVER (PARTITION BY id_cliente ORDER BY count(*) DESC, uf_cliente) AS k
       FROM s WHERE uf_cliente IS NOT NULL GROUP BY id_cliente, uf_cliente)
SELECT rank::INTEGER AS rank, r.id_cliente, nm.nome_cliente, uf.uf_cliente, sales_count, revenue
FROM r LEFT JOIN nm ON r.id_cliente = nm.id_cliente AND nm.k = 1
       LEFT JOIN uf ON r.id_cliente = uf.id_cliente AND uf.k = 1
WHERE rank <= 20
