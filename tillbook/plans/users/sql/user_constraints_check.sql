SELECT source_id, extraction_id, n_bad_pages, count(position) AS n_records,
    count(position) - count(id) AS null_ids, count(DISTINCT id) FILTER (copies > 1) AS repeated_ids,
    count(position) - count(firstName) AS null_first_names,
    count(position) - count(lastName) AS null_last_names,
    n_bad_pages + null_ids + repeated_ids + null_first_names + null_last_names = 0 AS passed
FROM (
    SELECT source_id, extraction_id, count(*) - count(records) AS n_bad_pages FROM read_pages
    GROUP BY ALL
)
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY source_id, extraction_id, id) AS copies FROM user_records
) USING (source_id, extraction_id)
GROUP BY source_id, extraction_id, n_bad_pages
