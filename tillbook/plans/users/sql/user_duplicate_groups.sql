WITH RECURSIVE contacts AS (
    SELECT * FROM (
        SELECT id, lower(trim(email, ' ')) AS email, trim(phone, ' ') AS phone,
            trim(bank.cardNumber, ' ') AS card
        FROM user_docs
    ) UNPIVOT (contact FOR field IN (email, phone, card))
    WHERE contact <> '' QUALIFY count(*) OVER (PARTITION BY field, contact) <= 50
), links AS (
    SELECT a.id AS a, b.id AS b FROM contacts AS a JOIN contacts AS b USING (field, contact)
), reached(id, origin) AS (
    SELECT id, id FROM user_docs
    UNION
    SELECT b, origin FROM reached JOIN links ON a = id WHERE origin < b
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT id, min(origin) AS group_id FROM reached GROUP BY ALL)
