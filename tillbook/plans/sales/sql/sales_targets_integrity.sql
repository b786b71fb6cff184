WITH sold AS (SELECT ano || '/' || mes || '/' || estado AS key FROM sales),
planned AS (SELECT ano || '/' || mes || '/' || estado AS key, goal FROM targets)
SELECT 'targets_null_key' AS check_name, count(*) - count(key) AS violations FROM planned
UNION ALL SELECT 'targets_repeated_key', count(key)
    FROM (SELECT key FROM planned GROUP BY key HAVING count(*) > 1)
UNION ALL SELECT 'targets_null_value', count(*) - count(goal) FROM planned
UNION ALL SELECT 'targets_without_sales', count(key) FROM planned ANTI JOIN sold USING (key)
UNION ALL SELECT 'sales_null_key', count(*) - count(key) FROM sold
UNION ALL SELECT 'sales_without_target', count(key) FROM sold ANTI JOIN planned USING (key)
UNION ALL SELECT 'orders_with_many_customers', count(id_venda)
    FROM (SELECT id_venda FROM raw_sales GROUP BY id_venda HAVING count(DISTINCT id_cliente) > 1)
