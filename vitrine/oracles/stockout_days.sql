, r AS (SELECT DISTINCT * FROM inventory_silver WHERE id_produto IS NOT NULL AND data IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY id_produto, data ORDER BY horario DESC NULLS LAST, id_estoque DESC,
                                   quantidade_em_estoque DESC NULLS LAST) AS k FROM r),
d AS (SELECT id_produto, data, max(CASE WHEN k = 1 THEN quantidade_em_estoque END) AS closing_stock FROM l GROUP BY ALL)
SELECT id_produto, count_if(closing_stock <= 0) AS stockout_days, min(data) FILTER (WHERE closing_stock <= 0) AS first_stockout,
    max(data) FILTER (WHERE closing_stock <= 0) AS last_stockout, count(*) AS days_observed
FROM d GROUP BY id_produto HAVING count_if(closing_stock <= 0) > 0
