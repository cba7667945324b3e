-- The three cleaned (silver) tables, written in DuckDB SQL over the raw tables.
WITH
state_codes AS (
    SELECT Nome_estado, min(UF) AS UF FROM estados WHERE Nome_estado IS NOT NULL GROUP BY Nome_estado
),
product_categories AS (
    SELECT Produto, min(Categoria_produto) AS Categoria FROM produtos WHERE Produto IS NOT NULL GROUP BY Produto
),
sales_dated AS (
    SELECT *,
        CASE
            WHEN Ano IS NULL THEN NULL
            WHEN Mes IS NOT NULL AND Dia IS NOT NULL THEN try(make_date(Ano, Mes, Dia))
            WHEN Mes IS NOT NULL THEN try(make_date(Ano, Mes, 1))
            WHEN Dia IS NOT NULL THEN try(make_date(Ano, Dia, 1))
            ELSE try(make_date(Ano, 1, 1))
        END AS sale_date,
        regexp_extract(Horario, '^(\d{1,2}):(\d{2})(?::(\d{2}))?$', 1) AS hh,
        regexp_extract(Horario, '^(\d{1,2}):(\d{2})(?::(\d{2}))?$', 2) AS mi,
        regexp_extract(Horario, '^(\d{1,2}):(\d{2})(?::(\d{2}))?$', 3) AS ss
    FROM vendas_bronze
),
sales_silver AS (
    SELECT
        v.ID_venda AS id_venda,
        v.sale_date AS data,
        CASE
            WHEN regexp_matches(v.Horario, '^\d{4}-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?$')
                THEN try_cast(v.Horario AS TIMESTAMP)
            WHEN regexp_matches(v.Horario, '^\d{1,2}:\d{2}(:\d{2})?$') AND v.sale_date IS NOT NULL
                 AND v.hh::INT <= 23 AND v.mi::INT <= 59 AND coalesce(nullif(v.ss, '')::INT, 0) <= 59
                THEN v.sale_date + make_time(v.hh::INT, v.mi::INT, coalesce(nullif(v.ss, '')::INT, 0))
        END AS horario,
        v.Canal_venda AS canal_venda,
        v.Origem_venda AS origem_venda,
        v.ID_produto AS id_produto,
        v.Produto AS produto,
        coalesce(v.Categoria_produto, p.Categoria) AS categoria_produto,
        v.Preco_unitario AS preco_unitario,
        try_cast(v.Quantidade AS INTEGER) AS quantidade,
        v.Metodo_pagamento AS metodo_pagamento,
        v.ID_cliente AS id_cliente,
        v.Nome_cliente AS nome_cliente,
        v.Genero_cliente AS genero_cliente,
        try_cast(v.Idade_cliente AS INTEGER) AS idade_cliente,
        v.Cidade_cliente AS cidade_cliente,
        s.UF AS uf_cliente,
        v.Regiao_cliente AS regiao_cliente,
        try_cast(v.Avaliacao AS INTEGER) AS avaliacao
    FROM sales_dated v
    LEFT JOIN state_codes s ON v.UF_cliente = s.Nome_estado
    LEFT JOIN product_categories p ON v.Produto = p.Produto
),
inventory_dated AS (
    SELECT *,
        CASE WHEN regexp_matches(Data, '^\d{4}/\d{2}/\d{2}$') THEN try_strptime(Data, '%Y/%m/%d')::DATE END AS reading_date,
        regexp_extract(Horario, '^(\d{1,2}):(\d{2})(?::(\d{2}))?$', 1) AS hh,
        regexp_extract(Horario, '^(\d{1,2}):(\d{2})(?::(\d{2}))?$', 2) AS mi,
        regexp_extract(Horario, '^(\d{1,2}):(\d{2})(?::(\d{2}))?$', 3) AS ss
    FROM estoques_bronze
),
inventory_silver AS (
    SELECT
        ID_estoque AS id_estoque,
        ID_produto AS id_produto,
        replace(Produto, '_', ' ') AS produto,
        Categoria_produto AS categoria_produto,
        reading_date AS data,
        CASE
            WHEN regexp_matches(Horario, '^\d{4}-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?$')
                THEN try_cast(Horario AS TIMESTAMP)
            WHEN regexp_matches(Horario, '^\d{1,2}:\d{2}(:\d{2})?$') AND reading_date IS NOT NULL
                 AND hh::INT <= 23 AND mi::INT <= 59 AND coalesce(nullif(ss, '')::INT, 0) <= 59
                THEN reading_date + make_time(hh::INT, mi::INT, coalesce(nullif(ss, '')::INT, 0))
        END AS horario,
        try_cast(Quantidade_em_estoque AS INTEGER) AS quantidade_em_estoque,
        try_cast(Quantidade_novos_produtos AS INTEGER) AS quantidade_novos_produtos,
        try_cast(Quantidade_vendida AS INTEGER) AS quantidade_vendida
    FROM inventory_dated
),
social_silver AS (
    SELECT
        ID_social AS id_social,
        CASE WHEN regexp_matches(Data, '^\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$')
             THEN try_strptime(substr(Data, 1, 10), '%Y-%m-%d')::DATE END AS data,
        try_cast(Influencia_autor AS INTEGER) AS influencia_autor,
        Plataforma AS plataforma,
        Nome_produto AS produto,
        Categoria_produto AS categoria_produto,
        try_cast(nullif(regexp_extract(Comentario, 'Nota (\d)', 1), '') AS INTEGER) AS avaliacao,
        regexp_replace(Comentario, ' Nota \d', '', 'g') AS comentario
    FROM redes_sociais_bronze
)
