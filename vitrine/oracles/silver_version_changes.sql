, byname AS (SELECT lower(trim(nfc_normalize(Nome_estado))) AS k, min(UF) AS uf FROM estados GROUP BY 1),
spelt AS (
    SELECT ID_venda, coalesce((SELECT uf FROM byname WHERE k = lower(trim(nfc_normalize(UF_cliente)))),
                              (SELECT min(UF) FROM estados WHERE UF = upper(trim(UF_cliente)))) AS suggested
    FROM (SELECT DISTINCT ID_venda, UF_cliente FROM vendas_bronze)),
repaired AS (
    SELECT s.* REPLACE (coalesce(s.uf_cliente, r.suggested) AS uf_cliente)
    FROM (SELECT DISTINCT ON (id_venda) * FROM sales_silver) s JOIN spelt r ON s.id_venda = r.ID_venda),
removed AS (SELECT * FROM sales_silver EXCEPT ALL SELECT * FROM repaired),
added AS (SELECT * FROM repaired EXCEPT ALL SELECT * FROM sales_silver)
SELECT id_venda, 'removed' AS change, count(*) AS copies, uf_cliente FROM removed GROUP BY ALL
UNION ALL
SELECT id_venda, 'added', count(*), uf_cliente FROM added GROUP BY ALL
