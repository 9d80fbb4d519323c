SELECT DISTINCT * EXCLUDE (source_table) FROM tickers WHERE source_table = 'SEP'
