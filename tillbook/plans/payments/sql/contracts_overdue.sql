WITH coming AS (
    SELECT id_contrato, cpf, valor_pago AS last_amount, (due + INTERVAL 1 MONTH)::DATE AS next_due,
        ((SELECT max(run_date) FROM raw_payments) - next_due)::INT AS days_overdue
    FROM valid_payments
    WHERE id_contrato IS NOT NULL AND due IS NOT NULL AND valor_pago > 0
    QUALIFY row_number() OVER (
        PARTITION BY id_contrato ORDER BY due DESC, run_date DESC, row_id DESC
    ) = 1
)
SELECT *,
    CASE WHEN days_overdue <= 7 THEN '1_7' WHEN days_overdue <= 30 THEN '8_30'
        WHEN days_overdue <= 60 THEN '31_60' ELSE 'over_60' END AS band,
    EXISTS (
        FROM payments p WHERE p.id_contrato = c.id_contrato AND p.status_validacao = 'pendente'
            AND date_trunc('month', p.due) = date_trunc('month', c.next_due)
    ) AS has_pending_payment,
    EXISTS (
        FROM coming twin WHERE upper(twin.id_contrato) = upper(c.id_contrato) AND twin.days_overdue <= 0
    ) AS has_current_twin,
    EXISTS (
        FROM contract_schedule s WHERE s.id_contrato = c.id_contrato AND s.data_fim < c.next_due
    ) AS has_ended
FROM coming c
WHERE days_overdue > 0
