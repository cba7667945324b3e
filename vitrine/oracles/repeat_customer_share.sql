, c AS (SELECT id_cliente, count(DISTINCT data) AS days FROM sales_silver WHERE id_cliente IS NOT NULL GROUP BY id_cliente)
SELECT count(*) AS customers, count_if(days >= 2) AS repeat_customers,
    CASE WHEN count(*) > 0 THEN count_if(days >= 2) / count(*) END AS repeat_share FROM c
