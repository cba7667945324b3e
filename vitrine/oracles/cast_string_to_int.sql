SELECT ID_social, regexp_extract(Comentario, 'Nota (\d)', 1) AS rating_text,
    try_cast(nullif(regexp_extract(Comentario, 'Nota (\d)', 1), '') AS INTEGER) AS avaliacao FROM redes_sociais_bronze
