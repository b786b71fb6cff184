SELECT id_contrato, count(*) AS n_payments, sum(n - 1)::BIGINT AS n_repeats,
    fsum(amount) AS total_paid, max(data_pagamento) AS last_payment
FROM (
    SELECT id_contrato, data_pagamento, count(*) AS n,
        arg_min(valor_pago, (run_date, row_id)) AS amount
    FROM valid_payments WHERE id_contrato IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
