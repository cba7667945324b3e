, r AS (SELECT DISTINCT * FROM inventory_silver WHERE id_produto IS NOT NULL AND data IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY id_produto ORDER BY data DESC, horario DESC NULLS LAST, id_estoque DESC,
                                   quantidade_em_estoque DESC NULLS LAST) AS k FROM r)
SELECT l.id_produto, p.Produto AS produto, l.data, l.horario, l.quantidade_em_estoque
FROM l LEFT JOIN produtos p ON l.id_produto = p.ID_produto WHERE k = 1
