-- uses: current_prices
SELECT ticker, date, lag(date) OVER own AS previous_date, close / unadjusted_close AS factor,
       factor / lag(close / unadjusted_close) OVER own AS jump,
       CASE WHEN jump > 1.2 THEN 'split' WHEN jump > 1 THEN 'dividend' WHEN jump < 0.8 THEN 'reverse_split'
            ELSE 'other' END AS kind
FROM current_prices WHERE close > 0 AND unadjusted_close > 0
WINDOW own AS (PARTITION BY ticker ORDER BY date) QUALIFY jump > 1.002 OR jump < 0.998
