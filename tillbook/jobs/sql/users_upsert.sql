WITH changes AS (
    SELECT * FROM user_records
    WHERE id IS NOT NULL AND firstName IS NOT NULL AND lastName IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, position DESC
    ) = 1
)
SELECT id, firstName AS first_name, lastName AS last_name, age, email, address.city, company.title,
    bank.cardType AS card_type, action
FROM (
    SELECT *, if(id IN (SELECT id FROM user_docs), 'replaced', 'inserted') AS action FROM changes
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM user_docs ANTI JOIN changes USING (id)
)
