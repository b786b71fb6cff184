WITH months AS (
    SELECT estado, produto, ano, mes, fsum(revenue) AS earned FROM kept
    WHERE ano BETWEEN 2024 AND 2025 GROUP BY ALL HAVING earned IS NOT NULL
), growth AS (
    SELECT estado, produto, fsum(earned) FILTER (ano = 2024) AS base,
        CASE WHEN round(base, 2) <> 0 THEN fsum(earned) FILTER (ano = 2025) / base END AS factor
    FROM months GROUP BY estado, produto
)
SELECT estado, produto, strftime(make_date(2026, mes, 1), '%Y-%m') AS periodo,
    avg(earned) AS media_historica, factor AS growth_factor,
    avg(earned) * factor AS receita_projetada
FROM months JOIN growth USING (estado, produto) WHERE mes >= 7 GROUP BY estado, produto, mes, factor
