SELECT id_cliente, id_venda, ordered_at, order_no,
    if(claims, 'false_first', 'missed_first') AS problem
FROM (
    SELECT id_cliente, id_venda, min(sold_at) AS ordered_at,
        row_number() OVER (PARTITION BY id_cliente ORDER BY min(sold_at), id_venda) AS order_no,
        count(*) FILTER (flag_primeira_compra = 'Sim') > 0 AS claims,
        count(*) FILTER (flag_primeira_compra = 'Não') > 0 AS denies
    FROM sales WHERE id_cliente IS NOT NULL AND id_venda IS NOT NULL AND ano IS NOT NULL
    GROUP BY id_cliente, id_venda
)
WHERE (claims AND order_no > 1) OR (denies AND NOT claims AND order_no = 1)
