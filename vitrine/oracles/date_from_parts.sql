SELECT ID_venda, Ano, Mes, Dia, CASE WHEN Ano IS NULL THEN NULL
            WHEN Mes IS NOT NULL AND Dia IS NOT NULL THEN try(make_date(Ano, Mes, Dia))
            WHEN Mes IS NOT NULL THEN try(make_date(Ano, Mes, 1))
            WHEN Dia IS NOT NULL THEN try(make_date(Ano, Dia, 1))
            ELSE try(make_date(Ano, 1, 1)) END AS data FROM vendas_bronze
