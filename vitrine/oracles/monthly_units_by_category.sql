, r AS (SELECT DISTINCT * FROM inventory_silver WHERE data IS NOT NULL)
SELECT categoria_produto, year(data)::INTEGER AS ano, month(data)::INTEGER AS mes, count(*) AS readings,
    coalesce(sum(quantidade_novos_produtos), 0)::BIGINT AS received, coalesce(sum(quantidade_vendida), 0)::BIGINT AS sold,
    avg(quantidade_em_estoque) AS mean_stock
FROM r GROUP BY ALL
