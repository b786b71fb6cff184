WITH observations AS (
    SELECT id, address.city, company.title, bank.cardType AS card_type, fetched_at,
        to_json([address.city, company.title, bank.cardType]) AS tracked
    FROM user_records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY page_id DESC, position DESC) = 1
), changes AS (
    SELECT * FROM observations
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY fetched_at)
)
SELECT id, (row_number() OVER in_order)::INT AS version, city, title, card_type,
    fetched_at AS valid_from, lead(fetched_at) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY id ORDER BY fetched_at)
