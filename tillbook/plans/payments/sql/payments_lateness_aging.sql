SELECT *, amount / nullif(fsum(amount) OVER (PARTITION BY due_month), 0) AS amount_share
FROM (
    SELECT strftime(due, '%Y-%m') AS due_month,
        CASE WHEN late <= 0 THEN 'on_time' WHEN late <= 7 THEN '1_7' WHEN late <= 30 THEN '8_30'
            WHEN late <= 60 THEN '31_60' ELSE 'over_60' END AS band,
        count(*) AS n_payments, count(DISTINCT id_contrato) AS n_contracts,
        fsum(valor_pago) AS amount
    FROM (SELECT *, data_pagamento::DATE - due AS late FROM valid_payments WHERE due IS NOT NULL)
    GROUP BY ALL
)
