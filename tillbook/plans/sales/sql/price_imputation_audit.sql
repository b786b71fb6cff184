SELECT produto, count(*) AS n_rows, count(*) - count(valor_unitario) AS n_missing, mean_price,
    count(price) - count(valor_unitario) AS n_filled,
    coalesce(fsum(revenue) FILTER (valor_unitario IS NULL AND NOT outlier), 0) AS filled_revenue
FROM sales GROUP BY produto, mean_price
