SELECT ano_mes, estado, receita, meta, receita / nullif(meta, 0) AS atingimento
FROM (SELECT ano, mes, ano_mes, estado, fsum(revenue) AS receita FROM kept GROUP BY ALL)
LEFT JOIN (SELECT ano, mes, estado, fsum(goal) AS meta FROM targets GROUP BY ALL)
    USING (ano, mes, estado)
WHERE ano IS NOT NULL AND estado IS NOT NULL
