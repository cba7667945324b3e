, s AS (SELECT DISTINCT * FROM sales_silver), p AS (SELECT DISTINCT * FROM social_silver),
sg AS (SELECT data, count(*) AS n, sum(preco_unitario * quantidade) AS revenue FROM s WHERE data IS NOT NULL GROUP BY data),
pg AS (SELECT data, count(*) AS n, avg(avaliacao) AS r FROM p WHERE data IS NOT NULL GROUP BY data)
SELECT coalesce(sg.data, pg.data) AS data, coalesce(sg.n, 0) AS sales_count, sg.revenue, coalesce(pg.n, 0) AS posts,
    pg.r AS mean_post_rating
FROM sg FULL OUTER JOIN pg ON sg.data = pg.data
