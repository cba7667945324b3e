, s AS (SELECT DISTINCT * FROM sales_silver),
g AS (SELECT id_produto, sum(preco_unitario * quantidade) AS revenue, coalesce(sum(quantidade), 0)::BIGINT AS units
      FROM s WHERE id_produto IS NOT NULL GROUP BY id_produto HAVING sum(preco_unitario * quantidade) IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, id_produto) AS rank FROM g)
SELECT rank::INTEGER AS rank, r.id_produto, p.Produto AS catalogue_name, units, revenue
FROM r LEFT JOIN produtos p ON r.id_produto = p.ID_produto WHERE rank <= 10
