WITH bought AS (
    SELECT DISTINCT id_cliente, produto FROM kept
    WHERE id_cliente IS NOT NULL AND produto IS NOT NULL AND ano < 2026
)
SELECT id_cliente, unnest(generate_series(1, least(5, unbought)))::INT AS position
FROM (
    SELECT id_cliente, (SELECT count(DISTINCT produto) FROM bought) - count(*) AS unbought
    FROM bought GROUP BY id_cliente
)
