, r AS (SELECT DISTINCT * FROM inventory_silver WHERE id_produto IS NOT NULL AND data IS NOT NULL),
o AS (SELECT *, lag(quantidade_em_estoque) OVER w AS prev, row_number() OVER w AS n
      FROM r WINDOW w AS (PARTITION BY id_produto ORDER BY data, horario ASC NULLS FIRST, id_estoque, quantidade_em_estoque ASC NULLS FIRST, quantidade_novos_produtos ASC NULLS FIRST, quantidade_vendida ASC NULLS FIRST)),
g AS (SELECT id_produto, CASE WHEN n > 1 THEN quantidade_em_estoque::BIGINT
          - (prev::BIGINT + quantidade_novos_produtos::BIGINT - quantidade_vendida::BIGINT) END AS gap FROM o)
SELECT id_produto, count(gap) AS pairs_checked, count_if(gap <> 0) AS mismatches,
    coalesce(sum(abs(gap)), 0)::BIGINT AS total_abs_gap
FROM g GROUP BY id_produto
