SELECT 100000000::BIGINT AS capital, 0.05::DOUBLE AS participation
