, off AS (SELECT UF_cliente AS raw_value, count(*) AS rows FROM vendas_bronze
             WHERE UF_cliente IS NULL OR UF_cliente NOT IN (SELECT Nome_estado FROM estados WHERE Nome_estado IS NOT NULL)
             GROUP BY UF_cliente),
byname AS (SELECT lower(trim(nfc_normalize(Nome_estado))) AS k, min(UF) AS uf FROM estados GROUP BY 1)
SELECT raw_value, rows,
    coalesce((SELECT uf FROM byname WHERE k = lower(trim(nfc_normalize(raw_value)))),
             (SELECT min(UF) FROM estados WHERE UF = upper(trim(raw_value)))) AS suggested_uf
FROM off
