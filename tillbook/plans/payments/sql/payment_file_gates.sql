WITH days AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM payment_files
), checked AS (
    SELECT run_date, coalesce(n, 0) AS n_rows, received_at, [
        name FOR name
        IN ['cpf_cliente', 'data_pagamento', 'data_vencimento', 'id_contrato', 'valor_pago']
        IF NOT coalesce(list_contains(header, name), false)
    ] AS lacking
    FROM days LEFT JOIN payment_files USING (run_date)
    LEFT JOIN (SELECT run_date, count(*) AS n FROM raw_payments GROUP BY ALL) USING (run_date)
)
SELECT run_date, n_rows,
    CASE WHEN received_at IS NULL THEN 'absent' WHEN n_rows = 0 THEN 'empty'
        WHEN len(lacking) > 0 THEN 'missing_columns' ELSE 'ok' END AS outcome,
    CASE WHEN outcome = 'missing_columns' THEN array_to_string(lacking, ',') END AS missing, route
FROM checked LEFT JOIN passing_days USING (run_date)
