SELECT 'social_silver' AS table_name, 1::INTEGER AS position, 'id_social' AS column_name, 'bigint' AS data_type, count("id_social") AS non_null_count, count(*) AS row_count FROM social_silver
UNION ALL
SELECT 'social_silver' AS table_name, 2::INTEGER AS position, 'data' AS column_name, 'date' AS data_type, count("data") AS non_null_count, count(*) AS row_count FROM social_silver
UNION ALL
SELECT 'social_silver' AS table_name, 3::INTEGER AS position, 'influencia_autor' AS column_name, 'int' AS data_type, count("influencia_autor") AS non_null_count, count(*) AS row_count FROM social_silver
UNION ALL
SELECT 'social_silver' AS table_name, 4::INTEGER AS position, 'plataforma' AS column_name, 'string' AS data_type, count("plataforma") AS non_null_count, count(*) AS row_count FROM social_silver
UNION ALL
SELECT 'social_silver' AS table_name, 5::INTEGER AS position, 'produto' AS column_name, 'string' AS data_type, count("produto") AS non_null_count, count(*) AS row_count FROM social_silver
UNION ALL
SELECT 'social_silver' AS table_name, 6::INTEGER AS position, 'categoria_produto' AS column_name, 'string' AS data_type, count("categoria_produto") AS non_null_count, count(*) AS row_count FROM social_silver
UNION ALL
SELECT 'social_silver' AS table_name, 7::INTEGER AS position, 'avaliacao' AS column_name, 'int' AS data_type, count("avaliacao") AS non_null_count, count(*) AS row_count FROM social_silver
UNION ALL
SELECT 'social_silver' AS table_name, 8::INTEGER AS position, 'comentario' AS column_name, 'string' AS data_type, count("comentario") AS non_null_count, count(*) AS row_count FROM social_silver
