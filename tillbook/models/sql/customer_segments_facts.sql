SELECT id_cliente, (max(max(sold_at::DATE)) OVER () - max(sold_at::DATE))::INT AS recency_days,
    count(DISTINCT id_venda) AS n_orders, coalesce(fsum(revenue), 0) AS receita
FROM kept WHERE id_cliente IS NOT NULL AND sold_at IS NOT NULL
GROUP BY id_cliente
