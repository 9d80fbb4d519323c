SELECT year, 'infinity'::TIMESTAMPTZ AS cutoff, false AS continues FROM range(2020, 2022) AS years(year)
