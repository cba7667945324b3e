, s AS (SELECT *, date_trunc('month', data)::DATE AS mes_venda FROM (SELECT DISTINCT * FROM sales_silver))
SELECT concat_ws(',', CASE WHEN grouping(mes_venda) = 0 THEN 'mes_venda' END,
        CASE WHEN grouping(categoria_produto) = 0 THEN 'categoria_produto' END,
        CASE WHEN grouping(uf_cliente) = 0 THEN 'uf_cliente' END,
        CASE WHEN grouping(canal_venda) = 0 THEN 'canal_venda' END) AS grouped_by,
    mes_venda, categoria_produto, uf_cliente, canal_venda, count(*) AS sales_count,
    count(DISTINCT id_cliente) AS customers, sum(preco_unitario * quantidade) AS revenue
FROM s GROUP BY CUBE (mes_venda, categoria_produto, uf_cliente, canal_venda)
