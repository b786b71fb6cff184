SELECT status_entrega, count(*) AS pedidos, count(*) FILTER (complaint) AS feedbacks_negativos,
    round(avg(complaint::INT)::DECIMAL(28, 10), 4)::DOUBLE AS pct_feedback_negativo
FROM delivered GROUP BY ALL
