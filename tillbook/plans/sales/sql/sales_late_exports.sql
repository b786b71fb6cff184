SELECT ano, mes, count(*) AS n_rows, count(*) FILTER (late) AS n_late,
    max(exportado_em::DATE - sold_at::DATE)::INT AS longest_delay_days, fsum(revenue) AS receita,
    coalesce(fsum(revenue) FILTER (late), 0) AS late_revenue,
    late_revenue / nullif(receita, 0) AS late_share
FROM (SELECT *, exportado_em::DATE - last_day(sold_at) > 5 AS late FROM kept WHERE ano IS NOT NULL)
GROUP BY ano, mes
