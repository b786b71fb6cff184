WITH spellings AS (
    SELECT estado, cidade, count(*) AS n, strip_accents(lower(trim(cidade, ' '))) AS plain
    FROM raw_sales WHERE cidade IS NOT NULL GROUP BY estado, cidade
)
SELECT estado, rare.cidade, rare.n AS n_rows, common.cidade AS suggestion,
    common.n AS suggestion_rows, levenshtein(rare.plain, common.plain)::INT AS distance
FROM spellings AS rare JOIN spellings AS common USING (estado)
WHERE common.n >= 5 * rare.n AND distance <= 2
QUALIFY row_number() OVER (PARTITION BY estado, rare.cidade ORDER BY common.n DESC, suggestion) = 1
