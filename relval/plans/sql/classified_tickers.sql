SELECT DISTINCT * FROM sectors WHERE sector IS NOT NULL AND industry IS NOT NULL
