SELECT round(avg((orders = 1)::INT)::DECIMAL(28, 10), 4)::DOUBLE AS pct_pedido_unico
FROM (
    SELECT id_cliente, count(DISTINCT id_venda) AS orders FROM kept
    WHERE online AND id_cliente IS NOT NULL GROUP BY ALL
)
