WITH routed AS (SELECT * FROM payments JOIN passing_days USING (run_date))
SELECT row_id, run_date, cpf_cliente, id_contrato, data_pagamento, valor_pago
FROM routed AS archived
WHERE route = 'arquivar_log' AND status_validacao = 'valido' AND NOT EXISTS (
    SELECT 1 FROM routed AS loaded
    WHERE loaded.route = 'carregar_banco' AND loaded.cpf = archived.cpf
        AND loaded.id_contrato IS NOT DISTINCT FROM archived.id_contrato
        AND loaded.data_pagamento = archived.data_pagamento
)
