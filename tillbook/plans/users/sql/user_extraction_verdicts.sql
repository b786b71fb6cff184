SELECT source_id, extraction_id, count(position) AS n_records, nullif(concat_ws(',',
    if(bad_pages > 0, 'bad_pages', NULL),
    if(count(id) < n_records, 'null_ids', NULL),
    if(count(DISTINCT id) < count(id), 'repeated_ids', NULL),
    if(count(firstName) < n_records, 'null_first_names', NULL),
    if(count(lastName) < n_records, 'null_last_names', NULL),
    if(totals <> [n_records], 'count_differs_from_total', NULL)
), '') AS refusal, coalesce(accepted, false) AS supplies
FROM (
    SELECT source_id, extraction_id, count(*) - count(records) AS bad_pages,
        list(DISTINCT coalesce(if(records IS NULL, NULL, total), -1)) AS totals
    FROM read_pages GROUP BY ALL
)
LEFT JOIN (SELECT *, true AS accepted FROM accepted_extractions) USING (source_id, extraction_id)
LEFT JOIN user_records USING (source_id, extraction_id)
GROUP BY source_id, extraction_id, bad_pages, totals, accepted
