SELECT id_contrato, strftime(covered + INTERVAL 1 MONTH, '%Y-%m') AS first_month,
    strftime(next_covered - INTERVAL 1 MONTH, '%Y-%m') AS last_month,
    (date_diff('month', covered, next_covered) - 1)::INT AS n_months
FROM (
    SELECT id_contrato, date_trunc('month', due) AS covered,
        lead(covered) OVER (PARTITION BY id_contrato ORDER BY due) AS next_covered
    FROM valid_payments WHERE id_contrato IS NOT NULL AND valor_pago > 0 AND due IS NOT NULL
)
WHERE n_months > 0
