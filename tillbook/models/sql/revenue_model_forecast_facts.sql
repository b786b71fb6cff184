WITH states AS (
    SELECT estado, fsum(revenue) / 24 AS baseline FROM kept
    WHERE estado IS NOT NULL AND revenue IS NOT NULL AND ano IN (2024, 2025) GROUP BY ALL
)
SELECT estado, periodo, actual, baseline
FROM (SELECT *, printf('2026-%02d', unnest(range(1, 13))) AS periodo FROM states)
LEFT JOIN (SELECT estado, ano_mes AS periodo, fsum(revenue) AS actual FROM kept GROUP BY ALL)
    USING (estado, periodo)
