SELECT id_venda, data, produto, quantidade, n_copies, first_exported, last_exported
FROM (
    SELECT * EXCLUDE (exportado_em), count(*) AS n_copies, min(exportado_em) AS first_exported,
        max(exportado_em) AS last_exported
    FROM raw_sales GROUP BY ALL
)
WHERE n_copies > 1
