, u AS (SELECT id_produto, sum(quantidade) AS units FROM (SELECT DISTINCT * FROM sales_silver)
       WHERE data > (SELECT max(data) FROM sales_silver) - 90 GROUP BY id_produto),
l AS (SELECT id_produto, quantidade_em_estoque AS stock, row_number() OVER (PARTITION BY id_produto ORDER BY data DESC,
        horario DESC NULLS LAST, id_estoque DESC, quantidade_em_estoque DESC NULLS LAST) AS k
      FROM inventory_silver WHERE id_produto IS NOT NULL AND data IS NOT NULL)
SELECT c.ID_produto AS id_produto, c.Produto AS produto, coalesce(u.units, 0)::BIGINT AS units_90d, l.stock,
    CASE WHEN l.stock IS NOT NULL AND u.units > 0 THEN 90 * greatest(l.stock, 0) / u.units END AS days_of_cover,
    greatest(0, ceil(coalesce(u.units, 0) / 3) - greatest(coalesce(l.stock, 0), 0))::BIGINT AS reorder_units
FROM produtos c LEFT JOIN u ON c.ID_produto = u.id_produto LEFT JOIN l ON c.ID_produto = l.id_produto AND l.k = 1
