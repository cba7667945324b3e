, s AS (SELECT DISTINCT * FROM sales_silver), p AS (SELECT DISTINCT * FROM social_silver),
bounds AS (SELECT min(m) AS lo, max(m) AS hi FROM (
    SELECT year(data) * 12 + month(data) - 1 AS m FROM s WHERE data IS NOT NULL
    UNION ALL SELECT year(data) * 12 + month(data) - 1 FROM p WHERE data IS NOT NULL)),
months AS (SELECT unnest(range(lo, hi + 1)) AS m FROM bounds),
grid AS (SELECT c.ID_produto AS id_produto, c.Produto AS produto, months.m FROM produtos c CROSS JOIN months),
u AS (SELECT id_produto, year(data) * 12 + month(data) - 1 AS m, coalesce(sum(quantidade), 0) AS units
      FROM s WHERE data IS NOT NULL GROUP BY ALL),
q AS (SELECT produto, year(data) * 12 + month(data) - 1 AS m, count(*) AS posts FROM p WHERE data IS NOT NULL GROUP BY ALL),
series AS (SELECT g.id_produto, g.m, coalesce(q.posts, 0)::DOUBLE AS x, coalesce(u.units, 0)::DOUBLE AS y
           FROM grid g LEFT JOIN u ON g.id_produto = u.id_produto AND g.m = u.m LEFT JOIN q ON g.produto = q.produto AND g.m = q.m)
SELECT id_produto, count(*) AS months,
    CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM series GROUP BY id_produto
