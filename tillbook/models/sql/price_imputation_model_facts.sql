SELECT id_venda, data, produto, valor_unitario AS actual
FROM typed_sales
WHERE produto IS NOT NULL AND (valor_unitario IS NULL OR day(sold_at) IN (10, 20, 30))
