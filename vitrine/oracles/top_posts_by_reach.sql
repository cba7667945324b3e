, p AS (SELECT DISTINCT id_social, plataforma, influencia_autor, produto, avaliacao FROM social_silver WHERE influencia_autor IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY plataforma ORDER BY influencia_autor DESC, id_social) AS rank FROM p)
SELECT plataforma, rank::INTEGER AS rank, id_social, influencia_autor, produto, avaliacao FROM r WHERE rank <= 3
