SELECT status_entrega AS first_status, count(*) AS n_customers,
    count(*) FILTER (orders = 1) AS n_single, n_single / n_customers AS single_share
FROM (
    SELECT status_entrega, count(DISTINCT id_venda) OVER (PARTITION BY id_cliente) AS orders
    FROM kept WHERE online AND id_cliente IS NOT NULL AND id_venda IS NOT NULL AND ano IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_cliente ORDER BY sold_at, id_venda, status_entrega NULLS LAST
    ) = 1
)
GROUP BY status_entrega
