WITH cells AS (
    FROM (
        SELECT COLUMNS(* EXCLUDE (sold_at, city))::TEXT FROM (
            -- -0.0 and 0.0 are one value, but would be two texts.
            SELECT * REPLACE (
                if(valor_unitario = 0, 0, valor_unitario) AS valor_unitario,
                if(custo_unitario = 0, 0, custo_unitario) AS custo_unitario
            )
            FROM typed_sales
        )
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS n_missing, count(cell) AS n_distinct,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE raw_sales))
LEFT JOIN (SELECT column_name, cell, count(*) AS n FROM cells GROUP BY ALL) USING (column_name)
GROUP BY ALL
