SELECT id_venda, gaps.produto, sale_day,
    CASE WHEN sale_day IS NOT NULL THEN day END AS price_day,
    CASE WHEN sale_day IS NOT NULL THEN day_price END AS filled_price
FROM (SELECT *, sold_at::DATE AS sale_day FROM sales WHERE valor_unitario IS NULL) AS gaps
ASOF LEFT JOIN (
    SELECT produto, sold_at::DATE AS day, avg(valor_unitario) AS day_price FROM sales
    WHERE valor_unitario IS NOT NULL AND sold_at IS NOT NULL GROUP BY ALL
) AS known ON gaps.produto = known.produto AND sale_day >= day
