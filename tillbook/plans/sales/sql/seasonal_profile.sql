WITH months AS (
    SELECT ano, mes, fsum(revenue) AS earned FROM kept WHERE ano BETWEEN 2024 AND 2025 GROUP BY ALL
)
SELECT mes, count(earned)::INT AS n_years, avg(earned) AS media_historica, (
    SELECT fsum(earned) FILTER (ano = 2025) / nullif(fsum(earned) FILTER (ano = 2024), 0)
    FROM months
) - 1 AS taxa
FROM months GROUP BY mes
