WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY produto) AS n
    FROM (
        SELECT DISTINCT id_venda, produto FROM kept
        WHERE id_venda IS NOT NULL AND produto IS NOT NULL
    )
)
SELECT a.produto AS produto_a, b.produto AS produto_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT id_venda) FROM baskets) / (a.n * b.n) AS lift
FROM baskets AS a JOIN baskets AS b ON a.id_venda = b.id_venda AND a.produto < b.produto
GROUP BY a.produto, b.produto, a.n, b.n HAVING n_both >= 3
