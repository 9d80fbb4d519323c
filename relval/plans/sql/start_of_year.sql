SELECT year(date) AS year, min(date) AS start_of_year FROM daily_snapshot GROUP BY ALL
