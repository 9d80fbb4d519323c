-- uses: trailing_scores
SELECT startofmonth + INTERVAL 1 MONTH AS month, stock1, stock2,
       ceil(count(*) OVER (PARTITION BY startofmonth) / 10) AS book_size
FROM trailing_scores
QUALIFY row_number() OVER (PARTITION BY startofmonth ORDER BY combo_score, stock1, stock2) <= book_size
