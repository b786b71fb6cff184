SELECT canal, count(*) AS n_rows, count(*) FILTER (outlier) AS n_outliers,
    avg(outlier::INT) AS outlier_share,
    coalesce(fsum(revenue) FILTER (outlier), 0) AS outlier_revenue,
    coalesce(fsum(revenue) FILTER (NOT outlier), 0) AS kept_revenue
FROM sales GROUP BY ALL
