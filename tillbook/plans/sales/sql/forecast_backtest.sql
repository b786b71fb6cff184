WITH months AS (
    SELECT estado, ano, mes, fsum(revenue) AS earned FROM kept GROUP BY ALL
), growth AS (
    SELECT estado, fsum(earned) FILTER (ano = 2024) AS base,
        CASE WHEN round(base, 2) <> 0 THEN fsum(earned) FILTER (ano = 2025) / base END AS factor
    FROM months GROUP BY estado
)
SELECT estado, mes, max(earned) FILTER (ano = 2026) AS actual,
    avg(earned) FILTER (ano BETWEEN 2024 AND 2025) * factor AS projected,
    CASE WHEN round(actual, 2) <> 0 THEN (projected - actual) / actual END AS relative_error
FROM months JOIN growth USING (estado) WHERE mes <= 6
GROUP BY estado, mes, factor HAVING actual IS NOT NULL
