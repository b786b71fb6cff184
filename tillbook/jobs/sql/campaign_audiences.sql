SELECT 'premium_leader' AS audience, id, email, address.city FROM user_docs
WHERE bank.cardType = 'American Express' AND regexp_matches(company.title, 'manager|chief', 'i')
UNION ALL
SELECT 'young_premium', id, email, address.city FROM user_docs
WHERE bank.cardType = 'American Express' AND age < 35
UNION ALL
SELECT 'same_city', id, email, address.city FROM user_docs WHERE address.city = company.address.city
