SELECT id_parceiro, status_entrega, count(*) AS pedidos,
    count(*) / sum(count(*)) OVER (PARTITION BY id_parceiro) AS partner_share,
    sum(count(*)) OVER (PARTITION BY status_entrega) / sum(count(*)) OVER () AS overall_share,
    count(*) FILTER (complaint) AS feedbacks_negativos, avg(complaint::INT) AS negative_rate
FROM delivered GROUP BY id_parceiro, status_entrega QUALIFY id_parceiro IS NOT NULL
