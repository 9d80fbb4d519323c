SELECT DISTINCT ticker, date,
       if(isfinite(open), open, NULL) AS open,
       if(isfinite(high), high, NULL) AS high,
       if(isfinite(low), low, NULL) AS low,
       if(isfinite(close) AND close > 0, close, NULL) AS close,
       if(isfinite(unadjusted_close), unadjusted_close, NULL) AS unadjusted_close,
       if(isfinite(volume), volume, NULL) AS volume,
       received_at
FROM daily_prices
