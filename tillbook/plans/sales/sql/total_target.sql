SELECT round(fsum(goal)::DECIMAL(28, 7), 2)::DOUBLE AS meta_total FROM targets
