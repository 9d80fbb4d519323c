SELECT year, 'infinity'::TIMESTAMPTZ AS cutoff, true AS continues FROM range(2019, 2023) AS years(year)
