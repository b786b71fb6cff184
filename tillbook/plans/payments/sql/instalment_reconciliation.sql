WITH issued AS (
    SELECT *, strftime(data_vencimento, '%Y-%m') AS due_month FROM contract_schedule
    WHERE id_contrato IS NOT NULL AND data_vencimento IS NOT NULL
    QUALIFY instalment_id = max(instalment_id) OVER (PARTITION BY id_contrato, due_month)
),
ledger AS (
    SELECT * FROM valid_payments
    QUALIFY row_number() OVER (
        PARTITION BY cpf, id_contrato, data_pagamento ORDER BY run_date DESC, row_id DESC
    ) = 1
),
paid AS (
    SELECT id_contrato, strftime(due, '%Y-%m') AS due_month, count(*) AS n, fsum(valor_pago) AS total
    FROM ledger GROUP BY ALL
)
SELECT id_contrato, due_month, coalesce(n, 0) AS n_payments,
    if(isfinite(valor_devido), valor_devido, 0) AS amount_due, coalesce(total, 0) AS amount_paid,
    round((amount_due - amount_paid)::DECIMAL(28, 8), 2)::DOUBLE AS balance,
    CASE WHEN instalment_id IS NULL THEN 'unscheduled' WHEN balance = 0 THEN 'settled'
        WHEN balance < 0 THEN 'overpaid'
        WHEN data_vencimento >= (SELECT max(run_date) FROM raw_payments) THEN 'not_due'
        WHEN amount_paid > 0 THEN 'partial' ELSE 'unpaid' END AS status
FROM (SELECT * FROM issued WHERE data_fim IS NULL OR data_vencimento <= data_fim)
FULL JOIN paid USING (id_contrato, due_month)
