WITH fences AS (
    SELECT produto, len(sorted) AS n_rows, sorted[ceil(0.25 * n_rows)::BIGINT] AS q1,
        sorted[ceil(0.75 * n_rows)::BIGINT] AS q3, q3 + 3 * greatest(q3::BIGINT - q1, 1) AS fence
    FROM (
        SELECT produto, list(quantidade ORDER BY quantidade) AS sorted FROM raw_sales
        WHERE quantidade IS NOT NULL GROUP BY ALL
    )
)
SELECT fences.*, count(*) FILTER (quantidade > fence) AS n_above_fence,
    count(*) FILTER (quantidade >= 100) AS n_flagged,
    count(*) FILTER (quantidade > fence AND quantidade < 100) AS n_missed
FROM fences JOIN raw_sales USING (produto) GROUP BY ALL
