SELECT round(fsum(revenue)::DECIMAL(28, 7), 2)::DOUBLE AS receita FROM kept
