WITH days AS (
    SELECT *, fsum(earned) OVER (PARTITION BY ano, mes, estado ORDER BY day) AS so_far
    FROM (
        SELECT ano, mes, estado, sold_at::DATE AS day, fsum(revenue) AS earned
        FROM kept GROUP BY ALL
    )
)
SELECT ano, mes, estado, meta, fsum(earned) AS receita,
    min(day) FILTER (round(so_far, 4) >= round(meta, 4)) AS hit_day
FROM (SELECT ano, mes, estado, fsum(goal) AS meta FROM targets GROUP BY ALL)
LEFT JOIN days USING (ano, mes, estado)
WHERE meta > 0 AND ano IS NOT NULL AND mes IS NOT NULL AND estado IS NOT NULL
GROUP BY ano, mes, estado, meta
