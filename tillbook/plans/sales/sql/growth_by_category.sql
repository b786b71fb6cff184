SELECT categoria_produto, round((
    fsum(revenue) FILTER (ano = 2025) / nullif(round(fsum(revenue) FILTER (ano = 2024), 9), 0) - 1
)::DECIMAL(28, 10), 4)::DOUBLE AS crescimento_anual
FROM kept WHERE categoria_produto IS NOT NULL
GROUP BY ALL HAVING bool_or(ano = 2024) AND bool_or(ano = 2025)
