SELECT run_date, count(*) AS total,
    count(*) FILTER (status_validacao = 'valido') AS valid,
    count(*) FILTER (status_validacao = 'pendente') AS pending,
    count(*) - count(data_pagamento) AS bad_date,
    count(*) FILTER (data_pagamento::DATE > run_date) AS future_date,
    count(*) - count(valor_pago) AS bad_amount,
    count(*) FILTER (valor_pago < 0) AS negative_amount,
    count(*) - count(DISTINCT (cpf_cliente, id_contrato, data_pagamento)) AS duplicate,
    count(*) FILTER (length(cpf) IS DISTINCT FROM 11) AS bad_cpf
FROM payments GROUP BY ALL
