, s AS (SELECT DISTINCT id_cliente, date_trunc('month', data)::DATE AS month FROM sales_silver
       WHERE id_cliente IS NOT NULL AND data IS NOT NULL),
f AS (SELECT id_cliente, min(month) AS cohort_month FROM s GROUP BY id_cliente),
c AS (SELECT cohort_month, count(*) AS customers FROM f GROUP BY cohort_month),
a AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS n
      FROM s JOIN f USING (id_cliente) GROUP BY ALL),
g AS (SELECT cohort_month, customers,
             unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM s)) + 1)) AS months_since FROM c)
SELECT cohort_month, months_since::INTEGER AS months_since, customers, coalesce(n, 0) AS active_customers,
    coalesce(n, 0) / customers AS retention
FROM g LEFT JOIN a USING (cohort_month, months_since)
