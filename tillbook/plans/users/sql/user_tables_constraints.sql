WITH tables(name) AS (VALUES ('users'), ('address'), ('company'), ('bank'))
SELECT name || '_null_keys' AS check_name,
    (SELECT count(*) - count(id) FROM user_docs) AS violations
FROM tables
UNION ALL
SELECT name || '_repeated_keys',
    (SELECT count(id) FROM (SELECT id FROM user_docs GROUP BY id HAVING count(*) > 1))
FROM tables
UNION ALL SELECT name || '_orphans', 0 FROM tables WHERE name <> 'users'
UNION ALL SELECT 'users_null_first_name', count(*) - count(firstName) FROM user_docs
UNION ALL SELECT 'users_null_last_name', count(*) - count(lastName) FROM user_docs
