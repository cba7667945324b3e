, s AS (SELECT DISTINCT * FROM sales_silver),
r AS (SELECT id_venda, list_sort(list_filter([
        CASE WHEN preco_unitario IS NULL OR preco_unitario <= 0 THEN 'bad_price' END,
        CASE WHEN quantidade IS NULL OR quantidade < 1 THEN 'bad_quantity' END,
        CASE WHEN categoria_produto IS NULL OR categoria_produto = '' THEN 'no_category' END,
        CASE WHEN data IS NULL THEN 'no_date' END,
        CASE WHEN uf_cliente IS NULL THEN 'no_state' END,
        CASE WHEN id_produto IS NULL OR id_produto NOT IN (SELECT ID_produto FROM produtos WHERE ID_produto IS NOT NULL)
             THEN 'unknown_product' END], lambda x: x IS NOT NULL)) AS reasons
      FROM s)
SELECT id_venda, reasons FROM r WHERE len(reasons) > 0
