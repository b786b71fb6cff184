SELECT categoria_produto, fsum(earlier) AS base_revenue,
    fsum(if(comparable, (later_units - earlier_units) * earlier / earlier_units, 0))
        AS volume_effect,
    fsum(if(comparable, (later / later_units - earlier / earlier_units) * later_units, 0))
        AS price_effect,
    fsum(if(comparable, 0, later - earlier)) AS range_effect, fsum(later) AS current_revenue
FROM (
    SELECT categoria_produto,
        fsum(if(ano = 2024, revenue, 0)) AS earlier, fsum(if(ano = 2025, revenue, 0)) AS later,
        sum(quantidade) FILTER (ano = 2024) AS earlier_units,
        sum(quantidade) FILTER (ano = 2025) AS later_units,
        produto IS NOT NULL AND earlier_units > 0 AND later_units > 0 AS comparable
    FROM kept WHERE ano BETWEEN 2024 AND 2025 AND revenue IS NOT NULL
    GROUP BY categoria_produto, produto
)
WHERE categoria_produto IS NOT NULL GROUP BY ALL
