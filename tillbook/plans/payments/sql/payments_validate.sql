SELECT * EXCLUDE (cpf, due) FROM payments
