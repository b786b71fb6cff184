SELECT id_venda, min(sold_at) AS ordered_at, count(*) AS n_rows,
    count(DISTINCT produto) AS n_products, sum(quantidade)::BIGINT AS units,
    fsum(revenue) AS receita, fsum(margin) AS margem, bool_or(complaint) AS complained
FROM kept WHERE id_venda IS NOT NULL GROUP BY ALL
