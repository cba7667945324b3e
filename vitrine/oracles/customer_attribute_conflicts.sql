SELECT id_cliente, count(*) AS rows, count(DISTINCT nome_cliente) AS names,
    count(DISTINCT genero_cliente) AS genders, count(DISTINCT idade_cliente) AS ages, count(DISTINCT uf_cliente) AS states
FROM sales_silver WHERE id_cliente IS NOT NULL GROUP BY id_cliente
HAVING count(DISTINCT nome_cliente) > 1 OR count(DISTINCT genero_cliente) > 1
    OR count(DISTINCT idade_cliente) > 1 OR count(DISTINCT uf_cliente) > 1
