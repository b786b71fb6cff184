WITH coupons AS (
    SELECT canal, cupom_utilizado, count(DISTINCT id_venda) AS n_orders, fsum(revenue) AS receita,
        fsum(margin) AS margem, margem / nullif(round(receita, 9), 0) AS pct_margem
    FROM kept GROUP BY canal, cupom_utilizado
)
SELECT coupons.*, plain.pct_margem AS pct_margem_plain
FROM coupons LEFT JOIN (SELECT * FROM coupons WHERE cupom_utilizado IS NULL) AS plain
    ON plain.canal IS NOT DISTINCT FROM coupons.canal
