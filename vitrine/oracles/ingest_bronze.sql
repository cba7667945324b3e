SELECT 'sales_bronze' AS table_name, 21 AS column_count, count(*) AS row_count FROM vendas_bronze
UNION ALL SELECT 'inventory_bronze', 9, count(*) FROM estoques_bronze
UNION ALL SELECT 'social_bronze', 7, count(*) FROM redes_sociais_bronze
