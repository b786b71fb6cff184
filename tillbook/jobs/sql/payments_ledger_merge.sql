SELECT cpf, id_contrato, data_pagamento, data_vencimento, valor_pago,
    min(run_date) OVER (PARTITION BY cpf, id_contrato, data_pagamento) AS first_run_date,
    run_date AS last_run_date
FROM valid_payments
QUALIFY row_number() OVER (
    PARTITION BY cpf, id_contrato, data_pagamento ORDER BY run_date DESC, row_id DESC
) = 1
