SELECT DISTINCT year(date) AS year, 'infinity'::TIMESTAMPTZ AS cutoff, false AS continues FROM daily_prices
