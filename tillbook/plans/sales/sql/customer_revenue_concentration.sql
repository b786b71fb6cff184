SELECT id_cliente, receita, row_number() OVER ranking AS position,
    fsum(receita) OVER ranking / fsum(receita) OVER () AS cumulative_share
FROM (
    SELECT id_cliente, fsum(revenue) AS receita, round(receita::DECIMAL(28, 9), 4) AS ranked_by
    FROM kept WHERE id_cliente IS NOT NULL GROUP BY id_cliente
)
WHERE ranked_by > 0 WINDOW ranking AS (ORDER BY ranked_by DESC, id_cliente)
