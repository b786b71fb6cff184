WITH members AS (
    SELECT source_id, extraction_id, coalesce(list(id) FILTER (id IS NOT NULL), []) AS ids
    FROM sound_extractions LEFT JOIN user_records USING (source_id, extraction_id)
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(extraction_id) OVER in_order AS previous_extraction_id,
        lag(ids) OVER in_order AS previous_ids
    FROM members WINDOW in_order AS (PARTITION BY source_id ORDER BY extraction_id)
)
SELECT source_id, extraction_id, previous_extraction_id,
    len(ids) - n_stayed AS n_joined, len(previous_ids) - n_stayed AS n_left, n_stayed
FROM (SELECT *, len(list_intersect(ids, previous_ids)) AS n_stayed FROM steps)
WHERE previous_extraction_id IS NOT NULL
