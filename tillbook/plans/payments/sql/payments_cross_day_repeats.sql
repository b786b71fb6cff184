SELECT later.row_id, later.run_date, original.row_id AS original_row_id,
    original.run_date AS original_run_date,
        later.valor_pago <> original.valor_pago AS amount_changed
FROM valid_payments AS later
JOIN (
    SELECT * FROM valid_payments QUALIFY row_number() OVER (
        PARTITION BY cpf, id_contrato, data_pagamento ORDER BY run_date, row_id
    ) = 1
) AS original ON later.cpf = original.cpf AND later.data_pagamento = original.data_pagamento
    AND later.id_contrato IS NOT DISTINCT FROM original.id_contrato
WHERE later.run_date > original.run_date
