, r AS (SELECT DISTINCT * FROM inventory_silver WHERE id_produto IS NOT NULL)
SELECT id_produto, coalesce(sum(quantidade_vendida), 0)::BIGINT AS units_sold, avg(quantidade_em_estoque) AS mean_stock,
    CASE WHEN avg(quantidade_em_estoque) > 0 THEN coalesce(sum(quantidade_vendida), 0) / avg(quantidade_em_estoque) END AS turnover
FROM r GROUP BY id_produto
