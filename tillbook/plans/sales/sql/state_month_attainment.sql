SELECT *, receita_ytd / nullif(meta_ytd, 0) AS atingimento_ytd
FROM (
    SELECT ano, mes, estado, receita, meta, receita / nullif(meta, 0) AS atingimento,
        fsum(receita) OVER to_date AS receita_ytd, fsum(meta) OVER to_date AS meta_ytd
    FROM (SELECT ano, mes, estado, fsum(revenue) AS receita FROM kept GROUP BY ALL)
    FULL JOIN (SELECT ano, mes, estado, fsum(goal) AS meta FROM targets GROUP BY ALL)
        USING (ano, mes, estado)
    WHERE ano IS NOT NULL AND mes IS NOT NULL AND estado IS NOT NULL
    WINDOW to_date AS (PARTITION BY estado, ano ORDER BY mes)
)
