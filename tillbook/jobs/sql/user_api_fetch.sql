WITH answers AS (
    SELECT *, CASE WHEN total IS NOT NULL THEN len(records)::INT END AS n_users FROM read_pages
    QUALIFY page_id = max(page_id) OVER (PARTITION BY source_id, extraction_id, page_skip)
), requests AS (
    SELECT source_id, extraction_id, planned,
        unnest(range(0, greatest(planned, 1), 30)) AS page_skip
    FROM (
        SELECT source_id, extraction_id,
            max(total) FILTER (page_skip = 0 AND n_users IS NOT NULL) AS planned
        FROM answers GROUP BY ALL
    )
)
SELECT source_id, extraction_id, page_skip,
    CASE WHEN page_id IS NULL THEN 'missing' WHEN http_status <> 200 THEN 'http_error'
        WHEN n_users IS NULL THEN 'bad_body'
        WHEN n_users < least(30, planned - page_skip) THEN 'short' ELSE 'ok' END AS outcome,
    n_users
FROM requests LEFT JOIN answers USING (source_id, extraction_id, page_skip)
