, r AS (SELECT DISTINCT * FROM inventory_silver WHERE id_produto IS NOT NULL AND data IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY id_produto, data ORDER BY horario DESC NULLS LAST, id_estoque DESC,
                                   quantidade_em_estoque DESC NULLS LAST) AS k FROM r)
SELECT id_produto, data, max(CASE WHEN k = 1 THEN quantidade_em_estoque END) AS closing_stock, count(*) AS readings,
    coalesce(sum(quantidade_novos_produtos), 0)::BIGINT AS received, coalesce(sum(quantidade_vendida), 0)::BIGINT AS sold
FROM l GROUP BY id_produto, data
