, sold AS (
    SELECT id_produto, year(data) AS ano, month(data) AS mes, sum(quantidade) AS units, sum(preco_unitario * quantidade) AS revenue
    FROM (SELECT DISTINCT ON (id_venda) * FROM sales_silver) WHERE data IS NOT NULL AND id_produto IN (SELECT ID_produto FROM produtos)
    GROUP BY ALL),
posted AS (
    SELECT p.ID_produto AS id_produto, year(data) AS ano, month(data) AS mes, count(*) AS posts, avg(avaliacao) AS mean_post_rating
    FROM (SELECT DISTINCT ON (id_social) * FROM social_silver) s JOIN produtos p ON s.produto = p.Produto WHERE data IS NOT NULL
    GROUP BY ALL),
stocked AS (
    SELECT id_produto, year(data) AS ano, month(data) AS mes, quantidade_em_estoque AS closing_stock
    FROM inventory_silver WHERE data IS NOT NULL AND id_produto IN (SELECT ID_produto FROM produtos)
    QUALIFY row_number() OVER (PARTITION BY id_produto, year(data), month(data) ORDER BY data DESC, horario DESC NULLS LAST,
                               id_estoque DESC, quantidade_em_estoque DESC NULLS LAST) = 1)
SELECT id_produto, ano::INT AS ano, mes::INT AS mes, coalesce(units, 0)::BIGINT AS units, revenue, coalesce(posts, 0) AS posts,
    mean_post_rating, closing_stock
FROM sold FULL JOIN posted USING (id_produto, ano, mes) FULL JOIN stocked USING (id_produto, ano, mes)
