, c AS (
    SELECT CASE
        WHEN Comentario IS NULL THEN 'null'
        WHEN NOT regexp_matches(Comentario, 'Nota \d') THEN 'none'
        WHEN len(regexp_extract_all(Comentario, 'Nota \d')) >= 2 THEN 'multiple'
        WHEN regexp_matches(Comentario, '^Nota \d') THEN 'leading'
        WHEN regexp_matches(Comentario, 'Nota \d(\d|\.\d)') THEN 'extra_digits'
        WHEN NOT regexp_matches(Comentario, 'Nota \d\s*$') THEN 'not_final'
        ELSE 'standard' END AS marker_class
    FROM redes_sociais_bronze)
SELECT marker_class, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM c GROUP BY marker_class
