WITH RECURSIVE paid AS (
    SELECT DISTINCT id_contrato,
        CASE WHEN length(cpf) = 11 AND cpf <> repeat(cpf[1], 11) THEN cpf END AS payer
    FROM parsed_payments WHERE id_contrato IS NOT NULL
), links AS (
    SELECT DISTINCT a.id_contrato AS a, b.id_contrato AS b
    FROM paid AS a JOIN paid AS b USING (payer)
), reached(id_contrato, origin) AS (
    SELECT id_contrato, id_contrato FROM paid
    UNION
    SELECT b, origin FROM reached JOIN links ON a = id_contrato WHERE origin < b
), grouped AS (SELECT id_contrato, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT * FROM grouped JOIN (
    SELECT group_id, count(DISTINCT id_contrato) AS n_contracts, count(DISTINCT payer) AS n_payers
    FROM grouped JOIN paid USING (id_contrato) GROUP BY ALL
) USING (group_id)
