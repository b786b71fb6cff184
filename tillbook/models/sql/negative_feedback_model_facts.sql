SELECT id_venda, bool_or(complaint) AS complained
FROM kept WHERE online AND id_venda IS NOT NULL AND sold_at IS NOT NULL
GROUP BY ALL HAVING min(ano) >= 2026
