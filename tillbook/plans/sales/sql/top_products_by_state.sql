SELECT ano, estado, produto,
    row_number() OVER (PARTITION BY ano, estado ORDER BY round(receita, 4) DESC, produto)::INT
        AS position,
    receita, margem, receita / nullif(round(market, 9), 0) AS share
FROM (
    SELECT ano, estado, produto, fsum(revenue) AS receita, fsum(margin) AS margem
    FROM kept GROUP BY ALL
)
JOIN (SELECT ano, estado, fsum(revenue) AS market FROM kept GROUP BY ALL) USING (ano, estado)
WHERE produto IS NOT NULL AND receita IS NOT NULL QUALIFY position <= 5
