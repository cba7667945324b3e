, v AS (
    SELECT id_social, unnest(list_filter([
        CASE WHEN id_social IS NULL THEN 2 END,
        CASE WHEN NOT coalesce(id_social <= 9999, false) THEN 5 END,
        CASE WHEN data IS NULL THEN 6 END,
        CASE WHEN influencia_autor IS NULL THEN 7 END,
        CASE WHEN NOT coalesce(influencia_autor > 124 AND influencia_autor < 100001, false) THEN 9 END,
        CASE WHEN plataforma IS NULL THEN 10 END,
        CASE WHEN NOT coalesce(plataforma IN ('X (Twitter)', 'Facebook', 'Instagram', 'TikTok'), false) THEN 11 END,
        CASE WHEN NOT coalesce(length(plataforma) > 5 AND length(plataforma) < 12, false) THEN 12 END,
        CASE WHEN produto IS NULL THEN 13 END,
        CASE WHEN NOT coalesce(length(produto) > 5 AND length(produto) < 23, false) THEN 14 END,
        CASE WHEN categoria_produto IS NULL THEN 15 END,
        CASE WHEN NOT coalesce(categoria_produto IN ('Eletrodomésticos', 'Eletrônicos'), false) THEN 16 END,
        CASE WHEN NOT coalesce(length(categoria_produto) > 10 AND length(categoria_produto) < 17, false) THEN 17 END,
        CASE WHEN avaliacao IS NULL THEN 18 END,
        CASE WHEN NOT coalesce(avaliacao::VARCHAR IN ('1', '2', '3', '4', '5'), false) THEN 19 END,
        CASE WHEN NOT coalesce(avaliacao::VARCHAR IN ('2', '3', '4', '5'), false) THEN 20 END,
        CASE WHEN NOT coalesce(avaliacao <= 5, false) THEN 22 END,
        CASE WHEN comentario IS NULL THEN 23 END,
        CASE WHEN NOT coalesce(length(comentario) > 37 AND length(comentario) < 81, false) THEN 24 END
    ], lambda x: x IS NOT NULL))::INTEGER AS rule_id
    FROM social_silver)
SELECT DISTINCT id_social, rule_id FROM v
