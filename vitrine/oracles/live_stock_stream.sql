, latest AS (
    SELECT id_produto, horario AS reading_time, quantidade_em_estoque AS reading_stock FROM inventory_silver
    WHERE id_produto IS NOT NULL AND horario IS NOT NULL AND quantidade_em_estoque IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_produto ORDER BY horario DESC, id_estoque DESC, quantidade_em_estoque DESC) = 1)
SELECT l.id_produto, reading_time, reading_stock, coalesce(sum(s.quantidade), 0)::BIGINT AS sold_since,
    (reading_stock - coalesce(sum(s.quantidade), 0))::BIGINT AS expected_stock
FROM latest l LEFT JOIN (SELECT DISTINCT ON (id_venda) * FROM sales_silver) s
    ON s.id_produto = l.id_produto AND s.horario > l.reading_time
GROUP BY l.id_produto, reading_time, reading_stock
