, long AS (
    UNPIVOT (SELECT 'sales_silver' AS table_name, data, preco_unitario, quantidade::DOUBLE AS quantidade,
                    idade_cliente::DOUBLE AS idade_cliente, avaliacao::DOUBLE AS avaliacao FROM sales_silver)
    ON preco_unitario, quantidade, idade_cliente, avaliacao INTO NAME column_name VALUE value
    UNION ALL
    UNPIVOT (SELECT 'inventory_silver' AS table_name, data, quantidade_em_estoque::DOUBLE AS quantidade_em_estoque,
                    quantidade_novos_produtos::DOUBLE AS quantidade_novos_produtos, quantidade_vendida::DOUBLE AS quantidade_vendida
             FROM inventory_silver)
    ON quantidade_em_estoque, quantidade_novos_produtos, quantidade_vendida INTO NAME column_name VALUE value
    UNION ALL
    UNPIVOT (SELECT 'social_silver' AS table_name, data, influencia_autor::DOUBLE AS influencia_autor, avaliacao::DOUBLE AS avaliacao
             FROM social_silver)
    ON influencia_autor, avaliacao INTO NAME column_name VALUE value),
counts AS (
    SELECT table_name, column_name, date_trunc('month', data)::DATE AS mes, value, count(*) AS here
    FROM long WHERE data IS NOT NULL GROUP BY ALL),
shares AS (
    SELECT *, sum(here) OVER (PARTITION BY table_name, column_name, mes) AS n,
        sum(here) OVER (PARTITION BY table_name, column_name, mes ORDER BY value) AS below
    FROM counts),
pairs AS (
    SELECT DISTINCT a.table_name, a.column_name, a.mes, a.n, b.n AS previous_n, b.mes AS previous
    FROM shares a JOIN shares b ON a.table_name = b.table_name AND a.column_name = b.column_name AND a.mes = b.mes + INTERVAL 1 MONTH),
points AS (
    SELECT p.*, s.value FROM pairs p JOIN shares s
        ON s.table_name = p.table_name AND s.column_name = p.column_name AND s.mes IN (p.mes, p.previous)),
compared AS (
    SELECT p.table_name, p.column_name, p.mes, p.n, p.previous_n,
        abs(coalesce(a.below, 0) / p.n - coalesce(b.below, 0) / p.previous_n) AS distance
    FROM points p
    ASOF LEFT JOIN shares a ON a.table_name = p.table_name AND a.column_name = p.column_name AND a.mes = p.mes AND p.value >= a.value
    ASOF LEFT JOIN shares b ON b.table_name = p.table_name AND b.column_name = p.column_name AND b.mes = p.previous AND p.value >= b.value),
furthest AS (SELECT table_name, column_name, mes, n, previous_n, max(distance) AS distance FROM compared GROUP BY ALL)
SELECT table_name, column_name, mes, n::BIGINT AS n, previous_n::BIGINT AS previous_n, distance,
    distance > 1.63 * sqrt((n + previous_n) / (n * previous_n)) AS drifted
FROM furthest
