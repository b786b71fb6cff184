SELECT address.country, address.state, company.department, count(*) AS n_users,
    100 * sum(1) FILTER (premium AND leader) / count(*) AS pct_premium_leaders,
    avg(age) FILTER (leader) AS leader_age,
    100 * sum(1) FILTER (address.city = company.address.city) / count(*) AS pct_same_city,
    100 * sum(1) FILTER (premium AND age < 35) / count(*) AS pct_young_premium
FROM (
    SELECT *, regexp_matches(company.title, 'manager|chief', 'i') AS leader,
        bank.cardType = 'American Express' AS premium
    FROM user_docs
)
GROUP BY ALL
