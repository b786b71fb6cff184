WITH ends AS (
    SELECT DISTINCT ano_mes, ano * 12 + mes AS last FROM kept WHERE ano IS NOT NULL
),
earned AS (
    SELECT ends.ano_mes, estado, fsum(revenue) AS receita
    FROM ends JOIN kept ON ano::BIGINT * 12 + mes BETWEEN last - 11 AND last
    WHERE estado IS NOT NULL GROUP BY ALL HAVING receita IS NOT NULL
), planned AS (
    SELECT ano_mes, estado, fsum(goal) AS meta
    FROM ends JOIN targets ON ano::BIGINT * 12 + mes BETWEEN last - 11 AND last
    WHERE mes BETWEEN 1 AND 12 GROUP BY ALL
)
SELECT ano_mes, estado,
    row_number() OVER (PARTITION BY ano_mes ORDER BY round(receita, 4) DESC, estado)::INT
        AS position,
    receita, meta, receita / nullif(meta, 0) AS atingimento
FROM earned LEFT JOIN planned USING (ano_mes, estado) QUALIFY position <= 10
