SELECT * FROM redes_sociais_bronze
