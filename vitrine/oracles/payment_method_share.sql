, s AS (SELECT DISTINCT * FROM sales_silver)
SELECT metodo_pagamento, count(*) AS sales_count, count(*) / sum(count(*)) OVER () AS share_of_sales,
    sum(preco_unitario * quantidade) AS revenue,
    sum(preco_unitario * quantidade) / sum(sum(preco_unitario * quantidade)) OVER () AS share_of_revenue,
    sum(preco_unitario * quantidade) / nullif(count(preco_unitario * quantidade), 0) AS mean_ticket
FROM s GROUP BY metodo_pagamento
