, s AS (SELECT DISTINCT * FROM sales_silver), p AS (SELECT DISTINCT * FROM social_silver),
sg AS (SELECT id_produto, sum(quantidade) AS units, sum(preco_unitario * quantidade) AS revenue, avg(avaliacao) AS sales_rating
       FROM s WHERE id_produto IS NOT NULL GROUP BY id_produto),
pg AS (SELECT produto, count(*) AS posts, avg(avaliacao) AS social_rating FROM p WHERE produto IS NOT NULL GROUP BY produto),
r AS (SELECT DISTINCT * FROM inventory_silver WHERE id_produto IS NOT NULL AND data IS NOT NULL),
l AS (SELECT id_produto, quantidade_em_estoque, row_number() OVER (PARTITION BY id_produto ORDER BY data DESC,
        horario DESC NULLS LAST, id_estoque DESC, quantidade_em_estoque DESC NULLS LAST) AS k FROM r)
SELECT c.ID_produto AS id_produto, c.Produto AS produto, c.Categoria_produto AS categoria_produto,
    coalesce(sg.units, 0)::BIGINT AS units, sg.revenue, sg.sales_rating, coalesce(pg.posts, 0) AS posts, pg.social_rating,
    sg.sales_rating - pg.social_rating AS rating_gap, l.quantidade_em_estoque AS latest_stock
FROM produtos c LEFT JOIN sg ON c.ID_produto = sg.id_produto LEFT JOIN pg ON c.Produto = pg.produto
    LEFT JOIN l ON c.ID_produto = l.id_produto AND l.k = 1
