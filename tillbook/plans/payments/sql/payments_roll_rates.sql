WITH instalments AS (
    SELECT id_contrato, date_trunc('month', due) AS month, min(data_pagamento::DATE - due) AS late,
        max(due) + INTERVAL 1 MONTH AS next_due,
        CASE WHEN late <= 0 THEN 'on_time' WHEN late <= 7 THEN '1_7' WHEN late <= 30 THEN '8_30'
            WHEN late <= 60 THEN '31_60' ELSE 'over_60' END AS band
    FROM valid_payments
    WHERE id_contrato IS NOT NULL AND due IS NOT NULL AND valor_pago > 0
    GROUP BY 1, 2
),
moves AS (
    SELECT strftime(this.month, '%Y-%m') AS due_month, this.band,
        coalesce(later.band, 'unpaid') AS next_band, count(*) AS n_contracts
    FROM instalments this
    LEFT JOIN instalments later
        ON later.id_contrato = this.id_contrato AND later.month = this.month + INTERVAL 1 MONTH
    WHERE this.next_due >= (SELECT min(run_date) FROM raw_payments)
        AND this.next_due < (SELECT max(run_date) FROM raw_payments)
    GROUP BY ALL
)
SELECT *, n_contracts / sum(n_contracts) OVER (PARTITION BY due_month, band) AS share FROM moves
