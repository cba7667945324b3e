SELECT ID_social, regexp_replace(Comentario, ' Nota \d', '', 'g') AS comentario FROM redes_sociais_bronze
