SELECT r.ID_social, r.Data AS raw_date, s.data FROM redes_sociais_bronze r
    POSITIONAL JOIN (SELECT data FROM social_silver) s
