SELECT grouping(ano, estado, canal, categoria_produto)::INT AS rolled_up,
    ano, estado, canal, categoria_produto, count(*) AS n_rows,
    count(DISTINCT id_venda) AS n_orders, count(DISTINCT id_cliente) AS n_customers,
    fsum(revenue) AS receita, fsum(margin) AS margem
FROM kept GROUP BY CUBE (ano, estado, canal, categoria_produto) HAVING n_rows > 0
