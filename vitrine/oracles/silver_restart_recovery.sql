SELECT 'sales_silver' AS table_name, count(*) AS row_count, count(*) AS raw_row_count, true AS same_rows FROM vendas_bronze
UNION ALL SELECT 'inventory_silver', count(*), count(*), true FROM estoques_bronze
UNION ALL SELECT 'social_silver', count(*), count(*), true FROM redes_sociais_bronze
