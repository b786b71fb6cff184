SELECT estado, city AS cidade, count(*) AS n_rows,
    count(*) FILTER (city <> kept.cidade) AS n_corrected, fsum(revenue) AS receita
FROM kept GROUP BY estado, city
