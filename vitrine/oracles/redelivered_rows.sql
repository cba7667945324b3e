, v AS (
    SELECT 'sales' AS table_name, ID_venda AS id, count(*) AS copies, count(DISTINCT v) AS versions FROM vendas_bronze v GROUP BY ID_venda
    UNION ALL SELECT 'inventory', ID_estoque, count(*), count(DISTINCT e) FROM estoques_bronze e GROUP BY ID_estoque
    UNION ALL SELECT 'social', ID_social, count(*), count(DISTINCT r) FROM redes_sociais_bronze r GROUP BY ID_social)
SELECT * FROM v WHERE copies > 1
