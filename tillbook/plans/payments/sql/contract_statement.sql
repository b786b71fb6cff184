SELECT id_contrato, data_pagamento, valor_pago, row_number() OVER in_order AS payment_no,
    fsum(valor_pago) OVER in_order AS paid_to_date,
    (data_pagamento::DATE - lag(data_pagamento::DATE) OVER in_order)::INT AS days_since_previous
FROM (
    SELECT id_contrato, data_pagamento, arg_max(valor_pago, (run_date, row_id)) AS valor_pago
    FROM valid_payments WHERE id_contrato IS NOT NULL GROUP BY id_contrato, data_pagamento
)
WINDOW in_order AS (PARTITION BY id_contrato ORDER BY data_pagamento)
