SELECT window_start, status_entrega, count(*) AS pedidos,
    count(*) FILTER (complaint) AS feedbacks_negativos, avg(complaint::INT) AS negative_rate
FROM (
    SELECT *, sold_at::DATE - unnest(range(7))::INT AS window_start FROM delivered
    WHERE sold_at IS NOT NULL
)
GROUP BY ALL
