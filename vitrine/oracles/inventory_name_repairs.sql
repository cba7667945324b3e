, off AS (SELECT produto, count(*) AS rows, min(id_produto) AS lo, max(id_produto) AS hi
             FROM inventory_silver
             WHERE produto IS NULL OR produto NOT IN (SELECT Produto FROM produtos WHERE Produto IS NOT NULL)
             GROUP BY produto)
SELECT produto, rows,
    coalesce((SELECT min(Produto) FROM produtos WHERE Produto = trim(regexp_replace(off.produto, ' +', ' ', 'g'))),
             CASE WHEN lo = hi THEN (SELECT min(Produto) FROM produtos WHERE ID_produto = lo) END) AS suggested
FROM off
