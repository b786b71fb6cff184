WITH months AS (
    SELECT categoria_produto, canal, ano_mes, ano * 12 + mes AS month,
        round(fsum(revenue), 9) AS receita
    FROM kept WHERE categoria_produto IS NOT NULL AND canal IS NOT NULL AND ano IS NOT NULL
    GROUP BY ALL
)
SELECT categoria_produto, canal, ano_mes, receita,
    receita / nullif(month_before, 0) - 1 AS growth_month,
    receita / nullif(year_before, 0) - 1 AS growth_year
FROM months
LEFT JOIN (SELECT categoria_produto, canal, month + 1 AS month, receita AS month_before FROM months)
    USING (categoria_produto, canal, month)
LEFT JOIN (SELECT categoria_produto, canal, month + 12 AS month, receita AS year_before FROM months)
    USING (categoria_produto, canal, month)
