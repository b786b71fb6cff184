SELECT id_contrato, cpf, valor_pago AS last_amount, (due + INTERVAL 1 MONTH)::DATE AS due_date
FROM (
    FROM valid_payments WHERE id_contrato IS NOT NULL AND due IS NOT NULL AND valor_pago > 0
    QUALIFY row_number() OVER (
        PARTITION BY id_contrato ORDER BY due DESC, run_date DESC, row_id DESC
    ) = 1
)
WHERE due_date > (SELECT max(run_date) FROM raw_payments)
