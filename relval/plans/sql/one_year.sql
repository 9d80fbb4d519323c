-- The years that are loaded, the time up to which each knows prices, and whether it builds on the year before.
SELECT 2021::BIGINT AS year, 'infinity'::TIMESTAMPTZ AS cutoff, false AS continues
