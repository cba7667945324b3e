SELECT DISTINCT * FROM redes_sociais_bronze
WHERE ID_social IN (SELECT DISTINCT ID_social FROM redes_sociais_bronze ORDER BY ID_social DESC LIMIT 5)
