-- The prepared inputs that the statements in each package's sql folder build on (DuckDB).
WITH typed_sales AS (
    SELECT * REPLACE (
        if(isnan(valor_unitario), NULL, valor_unitario) AS valor_unitario,
        if(isnan(custo_unitario), NULL, custo_unitario) AS custo_unitario
    ),
    CASE WHEN regexp_full_match(data, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?')
        AND data >= '0001' THEN try_cast(left(data, 19) AS TIMESTAMP) END AS sold_at,
    CASE
        WHEN cidade IN ('Belo Horisonte', 'BH') THEN 'Belo Horizonte'
        WHEN cidade IN ('Brasilia') THEN 'Brasília'
        WHEN cidade IN ('Rio de Janero', 'Rio de Janeiro/RJ') THEN 'Rio de Janeiro'
        WHEN cidade IN ('SP - São Paulo', 'Sao Paolo', 'Sâo Paulo') THEN 'São Paulo'
        ELSE cidade
    END AS city
    FROM raw_sales
),
sales AS (
    SELECT *,
        year(sold_at)::INT AS ano,
        month(sold_at)::INT AS mes,
        strftime(sold_at, '%Y-%m') AS ano_mes,
        coalesce(quantidade >= 100, false) AS outlier,
        canal IN ('Ecomm mono', 'Ecomm multi') AS online,
        coalesce(feedback_cliente IN (
            'Suporte não responde.', 'A entrega atrasou muito.', 'O produto veio quebrado.'
        ), false) AS complaint,
        coalesce(valor_unitario, mean_price) AS price,
        quantidade * price AS revenue,
        revenue - quantidade * custo_unitario AS margin
    FROM typed_sales
    LEFT JOIN (SELECT produto, favg(valor_unitario) AS mean_price FROM typed_sales GROUP BY ALL)
        USING (produto)
),
kept AS (SELECT * FROM sales WHERE NOT outlier),
delivered AS (SELECT * FROM kept WHERE online AND status_entrega IS NOT NULL),
targets AS (
    SELECT ano, mes, estado,
        if(isnan(meta_faturamento_mensal), NULL, meta_faturamento_mensal) AS goal
    FROM raw_targets
),
unmarked_payments AS (
    SELECT row_id, run_date,
        CASE WHEN COLUMNS(* EXCLUDE (row_id, run_date))
            NOT IN ('', 'NA', 'N/A', 'null', 'None', 'NaN')
            THEN COLUMNS(* EXCLUDE (row_id, run_date)) END
    FROM raw_payments
),
parsed_payments AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(
            data_pagamento, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)? *'
        ) AND trim(data_pagamento) >= '0001'
            THEN try_cast(trim(data_pagamento) AS TIMESTAMP) END AS data_pagamento,
        CASE WHEN regexp_full_match(valor_pago, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(valor_pago AS DOUBLE))
            THEN try_cast(valor_pago AS DOUBLE) END AS valor_pago
    ),
    regexp_replace(cpf_cliente, '[^0-9]', '', 'g') AS cpf,
    CASE WHEN regexp_full_match(data_vencimento, '\d{4}-\d\d-\d\d') AND data_vencimento >= '0001'
        THEN try_cast(data_vencimento AS DATE) END AS due
    FROM unmarked_payments
),
payments AS (
    SELECT *, if(motivo_validacao = '', 'valido', 'pendente') AS status_validacao
    FROM (
        SELECT *, concat(
            if(data_pagamento IS NULL, 'data_pagamento ausente ou invalida| ', ''),
            if(data_pagamento::DATE > run_date, 'data_pagamento no futuro| ', ''),
            if(valor_pago IS NULL, 'valor_pago ausente ou invalido| ', ''),
            if(valor_pago < 0, 'valor_pago negativo| ', ''),
            if(row_id > min(row_id) OVER same_payment, 'pagamento duplicado| ', ''),
            if(length(cpf) IS DISTINCT FROM 11, 'cpf com formato estranho| ', '')
        ) AS motivo_validacao
        FROM parsed_payments
        WINDOW same_payment AS (PARTITION BY run_date, cpf_cliente, id_contrato, data_pagamento)
    )
),
valid_payments AS (SELECT * FROM payments WHERE status_validacao = 'valido'),
passing_days AS (
    SELECT run_date, header, if(isodow(run_date) <= 5, 'carregar_banco', 'arquivar_log') AS route
    FROM payment_files
    WHERE run_date IN (SELECT run_date FROM raw_payments) AND list_has_all(
        header, ['cpf_cliente', 'id_contrato', 'data_pagamento', 'data_vencimento', 'valor_pago']
    )
),
json_pages AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS document
    FROM user_pages
),
read_pages AS (
    SELECT * EXCLUDE (body, document),
        CASE WHEN json_type(document, '$.users') = 'ARRAY'
            THEN json_extract(document, '$.users[*]') END AS records,
        CASE WHEN json_type(document, '$.total') IN ('BIGINT', 'UBIGINT')
            THEN (document ->> '$.total')::BIGINT END AS total
    FROM json_pages
),
user_records AS (
    SELECT * EXCLUDE (record), unnest(json_transform(record, '{
        "id": "BIGINT", "firstName": "TEXT", "lastName": "TEXT", "age": "INT", "gender": "TEXT",
        "email": "TEXT", "phone": "TEXT", "username": "TEXT", "birthDate": "TEXT",
        "university": "TEXT",
        "address": {"address": "TEXT", "city": "TEXT", "state": "TEXT", "stateCode": "TEXT",
            "postalCode": "TEXT", "country": "TEXT",
            "coordinates": {"lat": "DOUBLE", "lng": "DOUBLE"}},
        "company": {"department": "TEXT", "name": "TEXT", "title": "TEXT",
            "address": {"city": "TEXT", "state": "TEXT", "country": "TEXT"}},
        "bank": {"cardExpire": "TEXT", "cardNumber": "TEXT", "cardType": "TEXT", "currency": "TEXT"}
    }'))
    FROM (
        SELECT source_id, extraction_id, fetched_at, page_id,
            (generate_subscripts(records, 1) - 1)::INT AS position, unnest(records) AS record
        FROM read_pages
    )
),
sound_extractions AS (
    SELECT source_id, extraction_id FROM read_pages GROUP BY ALL
    HAVING count(records) = count(*) AND count(total) = count(*)
        AND min(total) = max(total) AND sum(len(records)) = min(total)
    EXCEPT
    SELECT source_id, extraction_id FROM user_records GROUP BY ALL
    HAVING least(count(DISTINCT id), count(firstName), count(lastName)) < count(*)
),
accepted_extractions AS (
    SELECT source_id, max(extraction_id) AS extraction_id FROM sound_extractions GROUP BY ALL
),
accepted_users AS (
    SELECT * FROM user_records JOIN accepted_extractions USING (source_id, extraction_id)
)
