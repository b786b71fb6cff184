WITH days AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run_date,
        count(*) AS n_rows,
        lag(count(*)) OVER (ORDER BY run_date) AS previous_rows
    FROM raw_payments GROUP BY run_date
), lines AS (
    SELECT run_date, count(*) AS n, to_json(
        [cpf_cliente, id_contrato, data_pagamento, data_vencimento, valor_pago, observacao]
    ) AS line
    FROM raw_payments GROUP BY ALL
)
SELECT days.run_date, previous_run_date, n_rows,
    coalesce(sum(today.n) FILTER (earlier.n > 0), 0)::BIGINT AS n_seen_before,
    bool_and(today.n IS NOT DISTINCT FROM earlier.n) AND n_rows = previous_rows AS is_resent
FROM days JOIN lines AS today ON today.run_date = days.run_date
LEFT JOIN lines AS earlier ON earlier.run_date = previous_run_date AND earlier.line = today.line
GROUP BY days.run_date, previous_run_date, n_rows, previous_rows
