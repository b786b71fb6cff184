SELECT id_cliente, count(DISTINCT id_venda) AS n_orders, n_orders = 1 AS single_order,
    min(sold_at)::DATE AS first_day, max(sold_at)::DATE AS last_day
FROM kept WHERE online AND id_cliente IS NOT NULL GROUP BY id_cliente
