SELECT estado,
    round(earned::DECIMAL(28, 7), 2)::DOUBLE AS receita,
    round(planned::DECIMAL(28, 7), 2)::DOUBLE AS meta,
    round((earned / nullif(planned, 0))::DECIMAL(28, 10), 4)::DOUBLE AS pct_atingimento,
    round((planned - earned)::DECIMAL(28, 7), 2)::DOUBLE AS gap_absoluto
FROM (
    SELECT estado, fsum(revenue) AS earned FROM kept GROUP BY estado
    QUALIFY row_number() OVER (ORDER BY earned DESC NULLS LAST, estado NULLS FIRST) <= 10
)
JOIN (SELECT estado, fsum(goal) AS planned FROM targets GROUP BY ALL) USING (estado)
