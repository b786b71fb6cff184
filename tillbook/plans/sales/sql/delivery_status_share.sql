SELECT *, round((pedidos / sum(pedidos) OVER ())::DECIMAL(28, 10), 2)::DOUBLE AS pct_do_total
FROM (SELECT status_entrega, count(*) AS pedidos FROM delivered GROUP BY ALL)
