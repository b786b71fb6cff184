WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM (
        SELECT id_cliente, min(ano_mes) AS cohort, min(ano * 12 + mes) AS began FROM kept
        WHERE id_cliente IS NOT NULL AND ano IS NOT NULL GROUP BY ALL
    )
)
SELECT cohort, ano * 12 + mes - began AS months_since, count(DISTINCT id_cliente) AS n_active,
    cohort_size, n_active / cohort_size AS retention
FROM kept JOIN cohorts USING (id_cliente) WHERE ano IS NOT NULL
GROUP BY cohort, months_since, cohort_size
