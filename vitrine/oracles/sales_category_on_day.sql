, sale AS (SELECT DISTINCT ON (ID_venda) * FROM sales_dated),
found AS (
    SELECT s.ID_venda, s.sale_date, s.ID_produto, s.Categoria_produto, c.Categoria_produto AS on_day
    FROM sale s LEFT JOIN catalogo_vigencia c
        ON s.ID_produto = c.ID_produto AND s.sale_date >= c.Inicio AND (c.Fim IS NULL OR s.sale_date <= c.Fim)
    QUALIFY row_number() OVER (PARTITION BY s.ID_venda ORDER BY c.Inicio DESC NULLS LAST, c.ID_vigencia DESC) = 1)
SELECT ID_venda AS id_venda, sale_date AS data, ID_produto AS id_produto, on_day AS categoria_na_data,
    coalesce(Categoria_produto, on_day) AS categoria_produto
FROM found
