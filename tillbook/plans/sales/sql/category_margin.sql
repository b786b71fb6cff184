SELECT categoria_produto,
    round(earned::DECIMAL(28, 7), 2)::DOUBLE AS receita,
    round(gained::DECIMAL(28, 7), 2)::DOUBLE AS margem,
    round((gained / nullif(earned, 0))::DECIMAL(28, 10), 4)::DOUBLE AS pct_margem,
    round((earned / nullif(fsum(earned) OVER (), 0))::DECIMAL(28, 10), 4)::DOUBLE
        AS pct_receita_total
FROM (
    SELECT categoria_produto, fsum(revenue) AS earned, fsum(margin) AS gained FROM kept GROUP BY ALL
)
