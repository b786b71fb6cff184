SELECT id, firstName AS first_name, lastName AS last_name, age, gender, email, phone, username,
    birthDate AS birth_date, university, u.address.address, u.address.city, u.address.state,
    u.address.stateCode AS state_code, u.address.postalCode AS postal_code, u.address.country,
    u.address.coordinates.lat, u.address.coordinates.lng, company.department AS company_department,
    company.name AS company_name, company.title AS company_title,
    company.address.city AS company_city, company.address.state AS company_state,
    company.address.country AS company_country, bank.cardExpire AS card_expire,
    bank.cardNumber AS card_number, bank.cardType AS card_type, bank.currency
FROM accepted_users AS u
