SELECT nm_indicador, round(exact::DECIMAL(28, 10), 2)::DOUBLE AS vlr_indicador
FROM (
    SELECT
        100 * sum(1) FILTER (premium AND leader) / count(*)
            AS percentual_usuarios_lideranca_cartao_premium,
        avg(age) FILTER (leader) AS idade_media_usuarios_lideranca,
        100 * sum(1) FILTER (address.city = company.address.city) / count(*)
            AS percentual_usuarios_mesmo_cidade_empresa,
        100 * sum(1) FILTER (premium AND age < 35) / count(*)
            AS percentual_usuarios_jovens_cartao_premium
    FROM (
        SELECT *, regexp_matches(company.title, 'manager|chief', 'i') AS leader,
            bank.cardType = 'American Express' AS premium
        FROM user_docs
    )
) UNPIVOT INCLUDE NULLS (exact FOR nm_indicador IN (COLUMNS(*)))
