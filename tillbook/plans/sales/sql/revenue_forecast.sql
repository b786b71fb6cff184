WITH months AS (
    SELECT ano, mes, ano_mes, fsum(revenue) AS earned FROM kept WHERE ano IS NOT NULL GROUP BY ALL
)
SELECT ano_mes AS periodo, earned AS receita_realizada,
    CASE WHEN ano_mes = max(ano_mes) OVER () THEN earned END AS receita_projetada
FROM months
UNION ALL
SELECT strftime(make_date(2026, mes, 1), '%Y-%m'), NULL, round((avg(earned) * (
    SELECT fsum(earned) FILTER (ano = 2025) / nullif(fsum(earned) FILTER (ano = 2024), 0)
    FROM months
))::DECIMAL(28, 7), 2)::DOUBLE
FROM months WHERE ano BETWEEN 2024 AND 2025 AND mes >= 7 GROUP BY mes
