SELECT ano_mes,
    round(earned::DECIMAL(28, 7), 2)::DOUBLE AS receita,
    round(planned::DECIMAL(28, 7), 2)::DOUBLE AS meta,
    round((earned / nullif(planned, 0))::DECIMAL(28, 10), 4)::DOUBLE AS pct_atingimento
FROM (SELECT ano, mes, ano_mes, fsum(revenue) AS earned FROM kept GROUP BY ALL)
JOIN (SELECT ano, mes, fsum(goal) AS planned FROM targets GROUP BY ALL) USING (ano, mes)
