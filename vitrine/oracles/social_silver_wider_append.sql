SELECT *, CASE WHEN data >= DATE '2024-01-01' THEN length(comentario)::INTEGER END AS comprimento_comentario
FROM social_silver
