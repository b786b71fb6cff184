SELECT ano, mes, produto, count(*) AS n_rows, count(*) FILTER (outlier) AS n_outliers,
    fsum(revenue) FILTER (NOT outlier) AS receita, fsum(margin) FILTER (NOT outlier) AS margem
FROM sales GROUP BY ALL
