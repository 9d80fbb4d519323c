SELECT unnest([1e6, 1e7, 1e8, 1e9])::BIGINT AS capital, 0.05::DOUBLE AS participation
