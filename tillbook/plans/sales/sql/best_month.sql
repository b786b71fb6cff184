SELECT concat(ano, '-', mes) AS periodo,
    round((earned / nullif(planned, 0))::DECIMAL(28, 10), 4)::DOUBLE AS atingimento
FROM (SELECT ano, mes, fsum(revenue) AS earned FROM kept GROUP BY ALL)
JOIN (SELECT ano, mes, fsum(goal) AS planned FROM targets GROUP BY ALL) USING (ano, mes)
QUALIFY row_number() OVER (ORDER BY atingimento DESC NULLS LAST, ano, mes) = 1
