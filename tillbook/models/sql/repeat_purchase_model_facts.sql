SELECT id_cliente, bool_or(ano = 2026 AND mes <= 6) AS bought_again
FROM kept WHERE id_cliente IS NOT NULL AND sold_at IS NOT NULL
GROUP BY ALL HAVING min(ano) < 2026
